"""Pages made up for training the main-text extractor.

``data-content`` says whether an element and what it holds belong to the main
text; an inner mark overrides an outer one.
"""

_WORDS = "The river rose slowly during the night and by morning the lower fields were under water, as the farmers had feared."

LABELLED_PAGES = [
    f"""<body data-content=no><header><a href=/>Daily Post</a></header><nav><ul><li><a href=/a>News</a></li><li><a href=/b>Sport</a></li></ul></nav>
<article data-content=yes><h1>Flood</h1><p>{_WORDS}</p><p>Short.</p><div class=ad data-content=no>Buy boots now</div><p>{_WORDS} <a href=/c>More</a> followed.</p><blockquote>So it was.</blockquote></article>
<footer>&copy; Daily Post</footer></body>""",
    f"""<body data-content=no><div id=header><img src=x>Gazette</div><div class="menu main-menu"><a href=/1>One</a><a href=/2>Two</a></div>
<div id=content data-content=yes><h2>Rain</h2><p>{_WORDS}</p><ul><li>First point</li><li>Second point</li></ul><p>{_WORDS}</p>
<div class="share social" data-content=no><a href=/s>Share</a></div></div>
<div class=sidebar><h3>Popular</h3><p>Ten tips for a dry cellar</p></div><div class="comments" id=comments><h3>Comments</h3><div class=comment><p>{_WORDS}</p></div></div>
<div class=footer><p>Imprint and contact</p></div></body>""",
    f"""<body data-content=no><div class="cookie-banner notice"><p>We use cookies to improve this site. By reading on you agree to their use and to our policy.</p><button>OK</button></div>
<main data-content=yes><section><h1>Harvest</h1><p>{_WORDS}</p><table><tr><th>Year</th><td>Tons</td></tr></table><pre>a b</pre></section>
<aside data-content=no><p>{_WORDS}</p></aside><section class=comments data-content=no><p>Nice text, thank you for it! I have read it twice.</p></section></main>
<form><label>Mail</label><input><select><option>Weekly</option></select><textarea>Message</textarea></form></body>""",
    f"""<body data-content=no><div class=nav><ul><li><a href=/x>Home</a></li><li><a href=/y>About</a></li></ul></div>
<div class="post article-body" data-content=yes><h1>Letter</h1><div><p>{_WORDS}</p><p>{_WORDS}</p></div><figure><figcaption>The bridge</figcaption></figure><ol><li>{_WORDS}</li></ol><p>End.</p>
<form data-content=no><label>Subscribe to our letter</label><button>Go</button></form></div>
<div class="advert sponsored promo"><p>{_WORDS}</p></div><div class="related links"><a href=/r>Another flood</a></div><div class="newsletter subscribe"><p>Get our news every week</p></div></body>""",
    f"""<body data-content=no><div><a href=/>Home</a> <a href=/n>New</a></div><div data-content=yes><p>{_WORDS}</p><p>Yes.</p><p>{_WORDS}</p></div><div><a href=/i>Imprint</a></div></body>""",
    f"""<body data-content=no><header class=site-header><p>The paper for the valley</p></header><article data-content=yes><header><h1>Dams</h1></header><p>{_WORDS}</p><div><span>Then</span> <em>it</em> <b>broke</b></div>
<aside class=related data-content=no><p>Read also</p></aside><section id=comments data-content=no><h2>Reader comments</h2><article class=comment><p>{_WORDS}</p></article></section><footer data-content=no><p>Filed under rivers</p></footer></article>
<div id=ads class=ads><p>Cheap pumps, today only</p></div><div class=breadcrumb><a href=/q>Valley</a></div><div role=alert class=notice><p>Our office is closed on Monday.</p></div></body>""",
    f"""<body data-content=no><div class=topbar>Call us</div><div class="entry-content story text" data-content=yes><p>{_WORDS}</p><h2>After</h2><p>{_WORDS}</p><dl><dt>Height</dt><dd>Two metres</dd></dl></div>
<div class="popup modal overlay"><p>Do you want to leave so soon? Take this offer before you go.</p></div><div class="widget tags">Water</div><div id=disqus_thread class=replies><p>{_WORDS}</p></div><div class=copyright><p>All rights reserved by the publisher.</p></div></body>""",
    f"""<body data-content=yes><h1>Plain page</h1><p>{_WORDS}</p><p>{_WORDS}</p><p>Bye.</p></body>""",
    f"""<html data-content=no><head><meta charset=utf-8><title>Locks</title></head><body><nav><ul><li><a href=/k>Canals</a></li><li><a href=/l>Locks</a></li><li><a href=/m>Mills</a></li></ul></nav>
<div class=ad>Boats for hire</div><article data-content=yes><h1>Locks</h1><p><b>{_WORDS}<br><p>Old.</p><p>{_WORDS}</p><p><b>In short, <i>it</i> held.<br><p>End.</p></article><footer>&copy; Valley &middot; {_WORDS}</footer></body></html>""",
    f"""<html data-content=no><body><header><nav><ul class=menu><li><a href=/k>Start</a><li><a href=/l>Archive</a></ul></nav></header><article data-content=yes><h1>Mills</h1><p>Two.</p><ul><li>One wheel</li><li>{_WORDS}</li></ul><p>So.</p></article>
<nav><ol><li><a href=/n>Next page</a></li></ol></nav><aside><ul><li>Most read today in the valley</li></ul></aside><footer><ul><li><a href=/i>Imprint</a></li></ul><p>{_WORDS}</p></footer></body></html>""",
    f"""<html data-content=no><body><nav><a href=/k>Start</a> <a href=/z>All</a></nav><article data-content=yes><h1>Note</h1><p>Yes.</p></article><footer>Valley paper</footer></body></html>""",
    f"""<html data-content=no><body><div class=nav><p><a href=/k>Start</a></p></div><main><article data-content=yes><h1>Banks</h1><p>{_WORDS}</p><p>{_WORDS}</p><div class=advertisement data-content=no><p>{_WORDS}</p></div><p>No.</p></article></main>
<section class=comments><h2>Comments</h2><ul><li><p>{_WORDS}</p></li><li><p>Well said</p></li></ul></section><form class=search><input><button>Find</button></form></body></html>""",
]
