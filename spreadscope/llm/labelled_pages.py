"""Small invented web pages whose main text is labelled, to train block classification.

The text of each main block begins with MAIN_MARK.
"""

MAIN_MARK = "§"

_LONG = "The old mill stands by the river where the road turns north, and in spring the water rises to the lowest step of its door. "

LABELLED_PAGES = [
    "<body><nav><ul><li><a href=1>Home</a><li><a href=2>News</a><li><a href=3>About us</a></ul></nav>"
    "<article><h1>§The mill</h1><p>§" + _LONG * 2 + "</p><p>§Yes.</p><p>§It closed in 1952.</p><p>§" + _LONG + "</p></article>"
    "<footer>All rights reserved. Printed in the valley by the mill society and its friends since 1980.</footer>",
    "<body><header><a href=/>The Valley Post</a></header><div class=ad>Buy two lamps today and we will send you a third one for nothing at all.</div>"
    "<main><h2>§Flood</h2><p>§" + _LONG + "</p><p>§<a href=x>Read the report</a></p><p>§Wait.</p></main>"
    "<aside><h3>Most read</h3><p>" + _LONG + "</p></aside><footer><p>Contact</p></footer>",
    "<body><div id=menu><a href=1>Start</a> <a href=2>Shop</a></div><div id=content><h1>§Bread</h1><p>§" + _LONG * 2 + "</p>"
    "<p>§Bake it for an hour and let it cool on a rack before you cut it.</p><p>§" + _LONG + "</p></div><div class=comments><p>" + _LONG + "</p><p>Nice.</p></div>",
    "<body><p><a href=1>Home</a> <a href=2>Archive</a> <a href=3>Contact</a></p><p>§" + _LONG * 2 + "</p><p>§So it was.</p><p>§" + _LONG + "</p>"
    "<p><a href=4>Next page</a></p>",
    "<body><div><a href=1>One</a></div><div><a href=2>Two</a></div><div>§" + _LONG + "</div><div>§" + _LONG * 3 + "</div><div><a href=5>Top</a></div>",
    "<body><div class='cookie notice'><p>We use cookies to make this page work and to count its visitors. " + _LONG + "</p><button>Accept</button></div>"
    "<article><header><h1>§Winter</h1><p>§By a reader</p></header><p>§Snow.</p><ul><li>§a scarf</li><li>§two gloves</li></ul><p>§" + _LONG + "</p>"
    "<div class=share><a href=1>Share</a></div><section class=comments><p>" + _LONG + "</p></section></article><form><p>Leave your address for the weekly letter</p></form>",
    "<body><article><h1>§Short</h1><p>§One line.</p></article><footer><a href=1>Terms</a> of use</footer>",
    "<body><article><p>§Two words</p><p>§<a href=1>A link</a> and text</p></article><div class=sidebar><p>" + _LONG * 2 + "</p><a href=2>More</a></div>",
    "<body><nav>Start</nav><article>§No paragraph here.</article><div class=ad>Now cheaper.</div>",
    "<body><table><tr><td><a href=1>Maps</a></td><td>§" + _LONG * 2 + "</td></tr></table><p><a href=2>Imprint</a></p>",
    "<body>§Plain words without any markup at all, which is how some old pages are written.",
    "<body><h1>§A title over text</h1><p>§" + _LONG + "</p><p>§The end.</p>",
    # Plain pages, where only word counts and links of a block and its neighbours tell menus from text.
    "<body><div>Home</div><div>News</div><div>Sport</div><div>Weather</div><div>§" + _LONG * 2 + "</div><div>§Nobody came.</div><div>§" + _LONG + "</div>"
    "<div>Imprint</div><div>Terms</div><div>Top</div>",
    "<body><table><tr><td>Start</td><td>Maps</td><td>Shop</td></tr></table><div>§" + _LONG + "</div><div>§It rained.</div><div>§" + _LONG * 2 + "</div>"
    "<div><a href=1>Older</a></div><div>Printed in 1999</div><div>Contact</div>",
    "<body><div>Menu</div><div>Log in</div><h1>§The ferry</h1><div>§" + _LONG * 3 + "</div><div>§It still runs.</div><div>§" + _LONG + "</div><div>Share</div><div>Print</div>",
    # A form around the whole page, and small forms.
    "<body><form><div><a href=1>Home</a></div><div>§" + _LONG * 2 + "</div><div>§" + _LONG + "</div><div>Search</div></form>",
    "<body><form><article><h1>§The bridge</h1><p>§" + _LONG + "</p><p>§It held.</p></article></form><form><p>Your name</p><p>Your address</p></form>",
    "<body><article><p>§" + _LONG + "</p><form><p>Send me the weekly letter</p><label>Address</label></form><p>§" + _LONG + "</p></article>",
    # Articles of short paragraphs, of any length next to any other.
    "<body><article><h2>§Notes</h2><p>§" + _LONG + "</p><p>§The gate was left open again last night.</p><p>§Why?</p><p>§Nobody on the farm could say.</p><p>§No.</p>"
    "<p>§We closed it and went home.</p><p>§Rain.</p><p>§It was late, and the lamps were already lit by then.</p><p>§Yes.</p><p>§Two of us stayed.</p></article>",
    "<body><main><p>§He came by boat in the first week.</p><p>§Alone.</p><p>§Then the others came too, one after another.</p><p>§Soon.</p>"
    "<p>§" + _LONG * 2 + "</p><p>§There were six of them.</p><p>§Six.</p></main>",
]
