"""Operations for preparing text, page and embedding tables as training data.

Each module holds one operation with its own general interface; ``queries``
applies them to the tables of a data folder.
"""
