"""Handwritten synthetic HTML pages that mimic common website and site builder layouts.

Every main-content block contains the marker §; boilerplate blocks never do.
"""

SENTENCE = "The river rose all night and the town watched from the old bridge. "
P1, P2, P3 = (f"<p>§ {SENTENCE * count}</p>" for count in (4, 2, 6))
SHORT_PARAGRAPH = "<p>§ Nobody was hurt.</p>"
CHINESE_PARAGRAPH = "<p>§" + "河水整夜上涨，镇上的人在旧桥上看着。" * 6 + "</p>"
LINKS = "".join(
    f"<li><a href=/{n}>{n}</a></li>" for n in ("Home", "World", "Local news", "Sport")
)
MENU = f"<ul>{LINKS}</ul>"
READER_COMMENT = "<p>I lived there for twenty years and have never seen the water as high as this.</p>"
ABOUT = "<h3>About us</h3><p>We are a small paper that has served the valley since 1921.</p>"
FOOTER = "<p>© 2025 The Valley Post. All rights reserved. <a href=/p>Privacy</a></p>"
COOKIE_NOTICE = "<p>We use cookies to improve this site. By going on you agree to our use of them.</p>"
RELATED_LINKS = (
    "<ul>"
    + "<li><a href=/x>Ten things to know about the new dam</a></li>" * 3
    + "</ul>"
)
COMMENT_THREAD = (
    f"<li><div><b>Ann</b> says: <a href=#c>3 May</a></div>{READER_COMMENT}<a href=#r>Reply</a></li>"
    * 4
)

EDGE_CASE_PAGES = {
    "discussion section": f"<nav>{MENU}</nav><article><h1>§ Flood</h1><section id=results>"
    f"<h2>§ Results</h2>{P1}</section><section id=discussion><h2>§ Discussion</h2>{P3}{P2}"
    f"</section></article><footer>{FOOTER}</footer>",
    "page builder": f"<nav>{MENU}</nav><article><h1>§ Flood</h1>"
    f"<div class=elementor-widget-container>{P1}{P2}{P3}</div></article><footer>{FOOTER}</footer>",
    "many widgets": f"<header>{MENU}</header><div class=page>"
    + "".join(
        f"<div class=builder-widget><div class=builder-widget-container>{part}</div></div>"
        for part in ("<h1>§ Flood</h1>", P1 + P2, "<h2>§ Next day</h2>", P3, P2)
    )
    + f"</div><footer>{FOOTER}</footer>",
    "legal text": f"<nav>{MENU}</nav><article><h1>§ Terms</h1><div class=legal-text>{P1}{P2}</div>"
    f"</article><footer>{FOOTER}</footer>",
    "blog widget": f"<div class=header><h1>My blog</h1></div><div class='widget Blog'>"
    f"<h3>§ Flood</h3>{P1}{P2}{P3}</div><div class='widget Profile'>{ABOUT}</div>"
    f"<div class='widget Archive'><h2>Archive</h2>{MENU}</div>",
    "wrapper and h2": f"<div class=nav>{MENU}</div><div class=content-sidebar-wrap><div>"
    f"<h2>§ Flood</h2>{P1}{P2}</div><div class=sidebar>{ABOUT}{RELATED_LINKS}</div></div><div>{FOOTER}</div>",
    "form and h2": f"<form id=all><input type=hidden><div>{MENU}</div><div><h2>§ Flood</h2>{P1}"
    f"{SHORT_PARAGRAPH}{P3}</div><div>{FOOTER}</div></form>",
    "chinese in a form": f"<form><div>{MENU}</div><div><h1>§洪水</h1>{CHINESE_PARAGRAPH * 3}</div>"
    "<div>© 山谷邮报</div></form>",
    "live blog": f"<nav>{MENU}</nav><article><h1>§ Flood: live</h1>{P1}"
    + f"<article><h2>§ 10:05</h2>{P2}</article>" * 4
    + f"</article><footer>{FOOTER}</footer>",
    "linked subheading": f"<nav>{MENU}</nav><article><h1>§ Flood</h1>{P1}"
    f"<h2><a href=/dam>§ The dam</a></h2>{P2}</article><footer>{FOOTER}</footer>",
    "thoughts": f"<nav>{MENU}</nav><main><h1>§ Flood</h1>{P1}{P2}<div>"
    f"<h2>12 thoughts on Flood</h2>{READER_COMMENT * 4}</div></main>",
    "thread after the post": f"<div>{MENU}</div><div><div><h1>§ Flood</h1>{P2}{SHORT_PARAGRAPH}</div><div>"
    f"<h3>What people say</h3><ol>{COMMENT_THREAD * 3}</ol></div></div><div>{FOOTER}</div>",
    "blog theme": "<title>Flood | Post</title><div id=page><a class=skip href=#c>Skip to text</a>"
    f"<header id=masthead><p class=site-title><a href=/>Post</a></p><p>News of the valley</p><nav>"
    f"{MENU}</nav></header><div id=content><main><article class='post type-post'>"
    f"<header class=entry-header><h1>§ Flood</h1></header><div class=entry-content>{P1}<figure>"
    f"<img src=a><figcaption>§ The bridge at dawn</figcaption></figure>{P2}<ul><li>§ Sandbags"
    f"<li>§ Pumps</ul><div class=sharedaddy><h3>Share this:</h3>{MENU}</div></div><footer>Filed in "
    f"<a href=/n>News</a></footer></article><div id=comments><h2>4 Responses</h2><ol>{COMMENT_THREAD}</ol>"
    f"</div></main><aside>{ABOUT}{RELATED_LINKS}</aside></div><footer>{FOOTER}</footer></div>",
    "manual": f"<div class=related>{MENU}</div><div class=document><div class=body role=main>"
    f"<section id=sessions><h1>§ Sessions</h1>{P2}<section id=cookies><h2>§ Cookies</h2>{P1}"
    f"<div class=highlight><pre>§ get(url)</pre></div></section><section id=navigation>"
    f"<h2>§ Navigation</h2>{P2}</section></section></div><div class=sphinxsidebar><h3>Contents</h3>"
    f"{MENU}</div></div><div class=footer>{FOOTER}</div>",
    "layout table": f"<table><tr><td colspan=2><b>The Valley Post</b></td></tr><tr><td>{MENU}</td>"
    f"<td><h2>§ Flood</h2>§ {SENTENCE * 5}<br><br>§ {SENTENCE * 3}</td></tr><tr><td>{FOOTER}</td></tr></table>",
    "news with breaks": f"<div class=cookie-bar>{COOKIE_NOTICE}<button>OK</button></div><header>{MENU}"
    f"</header><main><article><h1>§ Flood</h1><p>§ By Ann Lee, 3 May</p>{P1}<div class=ad-slot>"
    f"Boats at half price this week only.</div>{P2}<aside><h3>Read more</h3>{RELATED_LINKS}</aside>{P3}"
    f"<div class=newsletter><h3>Stay informed</h3><p>Get our best stories every day.</p><form>"
    f"<input></form></div>{SHORT_PARAGRAPH}</article><section><h2>Most read</h2>{RELATED_LINKS}</section></main>",
    "no markup at all": f"<p><a href=/>Home</a> | <a href=/a>Archive</a></p><h1>§ Flood</h1>{P1}"
    f"<h2>§ Next day</h2>{P2}{SHORT_PARAGRAPH}{P3}<hr>{FOOTER}",
    "recipe": f"<div>{MENU}</div><div><h1>§ Soup</h1>{P2}<h2>§ You need</h2><ul>"
    f"{'<li>§ 2 onions</li>' * 6}</ul><h2>§ Steps</h2><ol>{f'<li>§ {SENTENCE}</li>' * 4}</ol></div>"
    f"<div>{ABOUT}</div><div>{FOOTER}</div>",
}

CARD = "<h3><a href=/c>Mayor opens the new school</a></h3><p>It took four years to build.</p>"
TABLE_ROWS = "<tr><th>§ Year<th>§ Level" + "<tr><td>§ 1993<td>§ 7.2 m" * 5

VARIED_PAGES = {
    "encyclopedia": f"<title>Flood - Wiki</title><div id=mw-head>{MENU}</div><div id=content>"
    f"<h1 id=firstHeading>§ Flood</h1><div id=bodyContent><div class=mw-parser-output><p>§ A "
    f"<a href=/f>flood</a> is an overflow of <a href=/w>water</a> on <a href=/l>dry land</a>.</p>"
    f"<div id=toc class=toc><h2>Contents</h2>{MENU}</div><h2>§ Causes</h2>{P1}{P2}<h3>§ Rain</h3>"
    f"{P3}</div></div></div><div id=mw-panel>{MENU}{MENU}</div><div id=footer>{FOOTER}</div>",
    "utility classes": f"<div class='flex flex-col'><div class='sticky top-0'>{MENU}</div>"
    f"<div class='mx-auto max-w-3xl'><h1 class=text-4xl>§ Flood</h1><div class='prose lg'>{P1}"
    f"<blockquote><p>§ We were lucky.</p></blockquote>{P2}</div></div><div class='grid gap-4'>"
    f"{f'<div class=p-4>{CARD}</div>' * 3}</div><div class=text-sm>{FOOTER}</div></div>",
    "data table": f"<header>{MENU}</header><article><h1>§ Levels</h1>{P2}<table>{TABLE_ROWS}</table>"
    f"{SHORT_PARAGRAPH}</article><footer>{FOOTER}</footer>",
    "brief": f"<header><h1>The Valley Post</h1><nav>{MENU}</nav></header><article><h2>§ Road shut"
    f"</h2>{SHORT_PARAGRAPH}</article><aside>{ABOUT}{READER_COMMENT * 3}</aside><footer>{FOOTER}</footer>",
    "questions": f"<nav>{MENU}</nav><main><h1>§ Questions</h1>"
    f"{f'<details><summary>§ Is it safe?</summary>{P2}</details>' * 4}</main><footer>{FOOTER}",
    "poem": f"<div id=nav>{MENU}</div><div id=poem><h1>§ Rain</h1>"
    f"{'<p>§ It falls<br>and falls again</p>' * 6}</div><div id=foot>{FOOTER}</div>",
    "reviews": f"<nav>{MENU}</nav><article><h1>§ The new pump</h1>{P1}{P2}</article>"
    f"<section><h2>Reader reviews (3)</h2>{f'<article><h4>Bob</h4>{READER_COMMENT}</article>' * 3}</section>",
    "consent first": f"<div role=dialog><h2>Your privacy</h2>{COOKIE_NOTICE * 6}<button>Accept</button>"
    f"</div><div>{MENU}</div><div><h1>§ Flood</h1>{P2}{SHORT_PARAGRAPH}</div><div>{FOOTER}</div>",
    "hero": f"<nav>{MENU}</nav><div class=hero-banner><h1>§ Flood</h1><p>§ A night in the valley"
    f"</p></div><div class=container><div class=row><div class=col-8>{P1}{P2}{P3}</div>"
    f"<div class=col-4>{ABOUT}{RELATED_LINKS}</div></div></div><footer>{FOOTER}</footer>",
    "one div a paragraph": f"<div><div>{MENU}</div><div><div><h1>§ Flood</h1></div>"
    f"{f'<div><div>{P2}</div></div>' * 5}</div><div>{MENU}{FOOTER}</div></div>",
    "paper": f"<header>{MENU}</header><article><h1>§ Floods</h1><section class=abstract>"
    f"<h2>§ Abstract</h2>{P2}</section><section id=related-work><h2>§ Related work</h2>{P1}"
    f"</section><section><h2>§ Concluding comments</h2>{P2}</section><section><h2>§ References</h2>"
    f"<ol>{'<li>§ Lee, A. Rivers of the north. 2019. <a href=/d>doi</a></li>' * 3}</ol></section>",
    "japanese": f"<div id=head><a href=/>ホーム</a> <a href=/n>ニュース</a></div><div id=a><h2>§洪水</h2>"
    f"{CHINESE_PARAGRAPH * 2}</div><div id=b><h3>人気記事</h3>{RELATED_LINKS}</div><div id=c>Copyright 2025 谷新聞</div>",
    "custom elements": f"<app-root><app-header>{MENU}</app-header><app-story><h1>§ Flood</h1>{P1}"
    f"{P2}</app-story><cookie-banner>{COOKIE_NOTICE}</cookie-banner><app-footer>{FOOTER}</app-footer>",
    "comment form": f"<nav>{MENU}</nav><div class=post><h2>§ Flood</h2>{P1}{P2}"
    "<h3>Leave a Reply</h3><p>Your email address will not be published.</p><form><p>"
    f"<label>Name</label><input></p><textarea></textarea></form></div><div>{FOOTER}</div>",
    "sidebar first": f"<div><div>{ABOUT}{READER_COMMENT * 2}{MENU}</div><div><h1>§ Flood</h1>{P2}{P2}</div>"
    f"</div><div>{FOOTER}</div>",
    "interview": f"<nav>{MENU}</nav><div><h1>§ The mayor</h1>{P2}"
    f"{f'<p><b>§ Were you afraid?</b></p><p>§ No.</p><p><b>§ Why?</b></p>{P2}' * 3}</div>{FOOTER}",
    "list of ten": f"<header>{MENU}</header><main><h1>§ Best boats</h1>{P2}"
    f"{f'<div class=item><h2><a href=/b>§ The Skiff 3</a></h2>{P2}</div>' * 5}</main>",
    "sponsored inside": f"<article><h1>§ Flood</h1>{P1}<section class=sponsored-content>"
    f"<h2>Why boats matter</h2>{READER_COMMENT * 3}</section>{P2}<p class=ad>Buy boats</p>{P2}</article>",
    "german": f"<div id=kopf>{MENU}</div><div id=inhalt><h1>§ Hochwasser</h1>{P1}{P2}"
    f"<h3>3 Kommentare</h3>{f'<div><b>Udo</b>{READER_COMMENT}</div>' * 3}</div><div id=fuss>{FOOTER}</div>",
    "article of teasers": f"<nav>{MENU}</nav><div class=story><h1>§ Flood</h1>{P1}{P3}</div>"
    f"<div><h2>More news</h2>{f'<article>{CARD}</article>' * 6}</div><footer>{FOOTER}</footer>",
    "no headline": f"<div>{MENU}</div><div>{P1}{P2}{P3}</div><div>{ABOUT}</div><div>{FOOTER}</div>",
    "several h1": f"<nav>{MENU}</nav><div><h1>§ Setup</h1>{P2}<h1>§ Use</h1>{P3}<pre>§ run it</pre>"
    f"<h1>§ Licence</h1><p>§ Released under the MIT License.</p></div><footer>{FOOTER}</footer>",
    "closing link": f"<nav>{MENU}</nav><article><h1>§ Flood</h1>{P1}<p>§ Read <a href=/r>the whole "
    f"report of the water board</a>.</p>{P2}</article>",
    "policy": f"<header>{MENU}</header><div class=cookie-policy><h1>§ Cookie policy</h1>{P1}"
    f"<h2>§ What we store</h2>{P2}</div><footer>{FOOTER}</footer>",
}

THAI_PARAGRAPH = "<p>§" + "แม่น้ำสูงขึ้นตลอดทั้งคืน" * 8 + "</p>"
BREADCRUMBS = "<a href=/>Home</a> &gt; <a href=/n>News</a> &gt; Flood"

# Held-out set: these pages did not influence feature selection or the choice of example pages.
HELD_OUT_PAGES = {
    "content system": f"<div id=page-wrapper><header role=banner><div class=region-header>{MENU}"
    f"</div></header><div class=layout-main><div class=region-content><h1>§ Flood</h1>"
    f"<article class=node><div class=field--name-body>{P1}{P2}</div></article></div>"
    f"<div class=region-sidebar-first>{ABOUT}{MENU}</div></div><footer>{FOOTER}</footer></div>",
    "government": f"<div id=global-cookie-message>{COOKIE_NOTICE}</div><header>{MENU}</header>"
    f"<div class=breadcrumbs>{BREADCRUMBS}</div><main><h1>§ Flood aid</h1>{SHORT_PARAGRAPH}"
    f"<h2>§ Who can apply</h2><ul><li>§ owners<li>§ tenants of two years</ul>{P2}</main>"
    f"<footer>{MENU}{FOOTER}</footer>",
    "newsletter": f"<div class=topbar>{MENU}</div><article class='newsletter-post post'>"
    f"<h1>§ Flood</h1><h3>§ What the night taught us</h3><div class=body>{P1}"
    f"<div class=subscribe-widget><p>Thanks for reading! Subscribe for free.</p><input></div>{P3}"
    f"</div></article><div class=footer>{FOOTER}</div>",
    "static blog": f"<header><a href=/>Ann's notes</a><nav>{MENU}</nav></header><main><article>"
    f"<header><h1>§ Flood</h1><time>§ 3 May 2025</time></header>{P2}<pre><code>§ pump --all</code>"
    f"</pre>{P1}</article><nav><a href=/o>Older</a> <a href=/n>Newer</a></nav></main>",
    "press release": f"<div id=t>{MENU}</div><div id=m><h2>§ Dam approved</h2><p>§ 3 May</p>"
    f"{P3}{P1}<h4>§ Notes to editors</h4><ol><li>§ {SENTENCE}<li>§ {SENTENCE}</ol></div>"
    f"<div id=b>{MENU}{FOOTER}</div>",
    "gallery": f"<nav>{MENU}</nav><article><h1>§ In pictures</h1>{SHORT_PARAGRAPH}"
    f"{f'<figure><img src=a><figcaption>§ {SENTENCE}</figcaption></figure>' * 5}</article>",
    "glossary": f"<div class=menu>{MENU}</div><div class=text><h1>§ Terms</h1><dl>"
    f"{f'<dt>§ Levee<dd>§ {SENTENCE}' * 5}</dl></div><div class=bottom>{FOOTER}</div>",
    "nested thread": f"<article><h1>§ Flood</h1>{P2}</article><div id=disqus_thread><ul><li>"
    f"<b>Bob</b>{READER_COMMENT * 2}<ul>{COMMENT_THREAD}</ul></li></ul></div>",
    "three columns": f"<div><h1><a href=/>Post</a></h1></div><div><div>{MENU}{MENU}</div><div>"
    f"<h2>§ Flood</h2>{P1}{P2}{SHORT_PARAGRAPH}</div><div><h3>Weather</h3><p>Rain, 12 degrees</p>{RELATED_LINKS}"
    f"</div></div><div>{FOOTER}</div>",
    "fonts and breaks": f"<center><a href=/>Home</a> - <a href=/l>Links</a></center><hr><h2>§ Flood"
    f"</h2><font size=2>§ {SENTENCE * 4}<br><br>§ {SENTENCE * 3}<br><br>§ {SENTENCE * 2}</font><hr><center>Copyright "
    "1999 Ann Lee</center>",
    "paywall": f"<header>{MENU}</header><article><h1>§ Flood</h1>{P1}{P2}<div class=paywall-box>"
    "<h2>Read on with a subscription</h2><p>Only one pound for the first month.</p>"
    f"<a href=/s>Subscribe</a></div></article><footer>{FOOTER}</footer>",
    "change log": f"<nav>{MENU}</nav><div class=markdown><h1>§ Changes</h1>"
    f"{'<h2>§ 1.2.0</h2><ul><li>§ Mend the pump valve<li>§ Add a gauge</ul>' * 4}</div>",
    "trending first": f"<header>{MENU}</header><div><h2>Trending</h2>{f'<div>{CARD}</div>' * 3}"
    f"</div><div><h1>§ Flood</h1>{P1}{P2}</div><div>{FOOTER}</div>",
    "responses": f"<div class=wrap><div class=entry><h2><a href=/f>§ Flood</a></h2>{P1}{P2}</div>"
    f"<h3>4 Responses to “Flood”</h3><ol>{COMMENT_THREAD}</ol></div><div>{MENU}</div>",
    "help centre": f"<header><form><input></form></header><div><aside>{RELATED_LINKS}</aside><section>"
    f"<h1>§ Reset the pump</h1><ol><li><p>§ Pull the plug.</p><li><p>§ Wait a minute.</p></ol>"
    f"<div class=note>{P2}</div></section></div><div><p>Was this helpful?</p><button>Yes</button>",
    "long read": f"<nav>{MENU}</nav><div><h1>§ Flood</h1>"
    + f"<div class=chapter><h2>§ Part</h2>{P3}{P1}{SHORT_PARAGRAPH}</div><div class=advert>Boats!</div>"
    * 6
    + f"</div><footer>{ABOUT}{FOOTER}</footer>",
    "roles only": f"<div role=banner><h1>Post</h1></div><div role=navigation>{MENU}</div>"
    f"<div role=main><h2>§ Flood</h2>{P2}{SHORT_PARAGRAPH}</div><div role=complementary>{ABOUT}{READER_COMMENT}</div>"
    f"<div role=contentinfo>{FOOTER}</div>",
    "thai": f"<div>{MENU}</div><div><h1>§น้ำท่วม</h1>{THAI_PARAGRAPH * 3}</div><div>{FOOTER}</div>",
    "fat footer": f"<div>{MENU}</div><div><h1>§ Flood</h1>{P2}</div><div><div>{ABOUT}</div><div>"
    f"<h3>Sections</h3>{MENU}</div><div><h3>Write to us</h3><p>1 Mill Lane</p></div>{FOOTER}</div>",
    "quote and tags": f"<nav>{MENU}</nav><article><h1>§ Flood</h1>{P1}<blockquote>§ Never again."
    f"</blockquote>{P2}<div class=tags>Tags: <a href=/r>river</a>, <a href=/w>weather</a></div>",
}
