"""Small invented lines with labelled personal data, to train the tagger of ``personal_data``.

Every name, number and address below is made up.  Labelled parts are written [kind:text].
"""

LABELLED_LINES = [
    "write to [email:ann.lee@post.example.org] before noon",
    "mail [email:bo@example.com], or come by",
    "his address was [email:k_7+news@mail3.example.net].",
    "contact: [email:office (at) example.org] for keys",
    "email [email:jo4@example] today",
    "our address: [email:info(at)example.net]",
    "ask [email:mia(at)example.com] about the boat",
    "[email:ann (at) example (dot) org] is the contact",
    "send it to [email:lee (at) example (dot) com], please",
    "the author, [email:k_lee (at) mail.example.co.uk], agreed",
    "send notes to [email:jo.may (at) post.example.org]. Thanks",
    "reach them at [email:kim (at) mail (dot) example (dot) net] for a talk",
    "she is at [email:post (at) example (dot) org] until May",
    "mail: [email:eva.may (at) example.org]",
    "mail: [email:eva(at)post.example.org]",
    "ask [email:sam(at)mail.example.com] for a room",
    "look (at) this",
    "we came (at) noon to the old house",
    "the office (at) example street was shut",
    "the host [ip:10.4.22.7] did not answer",
    "from [ip:192.0.2.55], port 80",
    "login from ip [ip:198.51.100.23] at night",
    "paid with card [card:4000 1234 5678 9010] on Monday",
    "card number [card:4000123456789017] was refused",
    "visa [card:4000-1234-5678-9010] expires in May",
    "call [phone:+1 (202) 555-0147] after six",
    "phone [phone:+44 20 7946 0958] or write",
    "tel [phone:(202) 555-0123] for rooms",
    "call me at [phone:202-555-0188] tonight",
    "phone: [phone:555-0199] and ask for Sam",
    "fax [phone:030 5550 1234] only",
    "mobile [phone:0171 555 0142] works best",
    "licensed under version 2.0. of the text",
    "the law of 1998 was changed in 2004 and 2011",
    "about 3500 people came on 12 May 2019",
    "section 4.2.1 of the manual",
    "version 10.2.3 came out in 2020",
    "from 10:30 to 12:45 the road is shut",
    "the price fell by 3.5 percent to 120.75",
    "pages 112-118 and 204-209 are missing",
    "order 20394857 was sent on 2021-03-04",
    "item 9807915762804490123344 in stock",
    'token = "04dbebab91ab85687d33" in the file',
    'key = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e06" here',
    "room 12, floor 3, seat 44",
    "a score of 3-2 after 90 minutes",
    "chapter 7 has 1200 words",
    "see @home and @work for notes",
    "x = 14 + 22 - 7",
    "| 12 | 7 | 19 | 4 |",
    "the 2 of them ran 10 km in 1999",
    "between 1914 - 1918 it stood empty",
    "1. first 2. second 3. third",
    "build 20240117 passed 318 checks",
]
