"""Small pages, made up, that teach the main-text extractor what is text and what surrounds it.

``data-text`` marks the elements whose words are the page's main text.
"""

STORY = (
    "<h1 data-text>The river came back in spring</h1>"
    "<p data-text>After two dry years the river ran again below the old mill, and people walked down to see it.</p>"
    "<p data-text>Nobody could say how long it would last, <a href='/rain'>given the rain</a>, but the ducks had made up their minds.</p>"
    "<ul data-text><li>They nested under the bridge.</li><li>They stayed until the first frost came.</li></ul>"
)

# Short headings, lines and list items, as in recipes and manuals.
RECIPE = (
    "<h1 data-text>Fish soup</h1><p data-text>This soup needs one pot and about an hour, and it tastes better on the second day.</p>"
    "<h2 data-text>You need</h2><ul data-text>"
    + "".join(f"<li>{item}</li>" for item in "trout onions leeks carrots butter cream salt pepper dill thyme garlic lemons bread".split())
    + "</ul><h2 data-text>What to do</h2><ol data-text><li>Chop everything</li><li>Melt the butter</li><li>Add water</li><li>Wait</li></ol>"
    "<p data-text>Put the fish in last and take the pot off the fire as soon as it turns white.</p><p data-text>Serve hot.</p>"
)

LABELLED_PAGES = [
    "<html><body><header><a href='/'>The Valley Paper</a> news from here</header><nav><ul><li><a href='/n'>News today</a></li>"
    "<li><a href='/s'>Sports results</a></li></ul></nav><div class='ad'>Buy two boats and get one oar free</div>"
    f"<article>{STORY}</article><aside>More stories you may like to read</aside><footer>All rights reserved by the paper</footer></body></html>",
    "<html><body><div class='menu'><a href='/a'>Start page</a> <a href='/b'>About us all</a></div>"
    "<div class='breadcrumb'>Home and then news and then rivers</div><div id='cookie-consent'>We use cookies to make this better</div>"
    f"<main>{STORY}<div class='share social'>Share this with your many friends</div><form>Subscribe with your mail address here</form>"
    "<section id='comments'><div class='comment'>I saw the ducks as well last week</div><div class='reply'>So did I and my dog</div></section>"
    "</main><div class='sidebar widget'>Weather for the next three days</div></body></html>",
    f"<html><body><div class='banner'>Spring sale ends this very evening</div><section class='content'>{STORY}</section>"
    "<div class='related recommended'>Five other rivers you should see</div><div class='newsletter subscribe'>Get our letter every single week</div>"
    "<div class='footer copyright'>Printed and bound in the valley</div></body></html>",
    "<html><body><div class='notice' role='alert'>This site will be closed on Monday</div><div class='login search'>Sign in or search the archive</div>"
    f"<div class='post'>{STORY}<div class='advert promo sponsor'>Paid for by the boat makers</div></div>"
    "<div class='pagination pager'>Older posts and also newer posts</div><div class='popup modal'>Wait and do not leave yet</div></body></html>",
    "<html><body><div class='navbar nav'><a href='/1'>One page more</a><a href='/2'>And another page</a></div><div class='sponsored ads'>Boats at half the price today</div>"
    f"<div>{STORY}</div><button>Click here to load more</button><select><option>Choose your own language here</option></select>"
    "<div class='disqus discussion'>Join the talk about this story</div><noscript>Please turn your scripts on again</noscript></body></html>",
    "<html><body><div class='header masthead'>The Valley Paper since a long time</div><div class='cookie gdpr'>Accept all of the cookies now</div>"
    f"<div class='entry'>{STORY}</div><div class='advertisement'>Oars and paddles for every hand</div><svg>logo of the paper</svg>"
    "<iframe>this frame shows an advert</iframe><dialog>Do you want to stay here</dialog><template>nothing to see in here</template></body></html>",
    "<html><body><div class='menu'><a href='/r'>All of our recipes</a> <a href='/k'>Kitchen tools</a></div>"
    f"<div>{RECIPE}</div><div class='related'>Seven more soups for cold days</div><div class='footer'>Cooked and written in the valley</div></body></html>",
    "<html><body><div class='header'>The Valley Kitchen and its many friends</div>"
    f"<div class='post'>{RECIPE}</div><div class='comments'>My children asked for more of it</div></body></html>",
]
