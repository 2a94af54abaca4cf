"""Hand-written HTML pages with synthetic content, held out from extractor training."""

TITLE = "Harbour bridge reopens after two years of repairs"
BODY = [
    "The old harbour bridge opened to traffic again on Monday, two years after inspectors found "
    "cracks in three of its piers. Commuters had faced a detour of eleven kilometres.",
    "Engineers replaced the deck, widened the cycle lane and added sensors that report strain "
    "every minute. The work cost less than planned, the council said.",
    "Buses return next week.",
]
ARTICLE = "\n\n".join([TITLE, *BODY])

_PARAGRAPHS_HTML = "".join(f"<p>{text}</p>" for text in BODY)
_NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
_READER_COMMENT = (
    "I drove over it this morning, and I must say that it is much smoother than before, although "
    "the lights at the northern end still take far too long to change for anyone's liking."
)
_COOKIE_NOTICE = "We use cookies to measure visits and to show offers. By staying here, you accept that."

LAYOUTS = {
    "semantic": f"""<!doctype html><html><head><title>{TITLE} - Coast Post</title></head><body>
        <header><h1><a href="/">Coast Post</a></h1><nav><ul>{_NAV_LINKS_HTML}</ul></nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{_PARAGRAPHS_HTML}
        <footer>Filed under <a href="/t">transport</a></footer></article>
        <section id="comments"><h2>3 comments</h2>{f"<article><p>{_READER_COMMENT}</p></article>" * 3}
        </section></main><aside><h3>About us</h3><p>{_READER_COMMENT}</p></aside>
        <footer><p>&copy; Coast Post. All rights reserved.</p></footer></body></html>""",
    "named divs": f"""<body class="single has-sidebar"><div id="cookieNotice"><p>{_COOKIE_NOTICE}</p>
        <button>OK</button></div><div id="top"><ul class="menu">{_NAV_LINKS_HTML}</ul></div>
        <div class="wrap"><div class="col-8"><h1 class="title">{TITLE}</h1>
        <div class="entry-content"><p>{BODY[0]}</p><div class="ad-box">Tyres at half price, only
        this week.</div><p>{BODY[1]}</p><form><p>Get our letter every day.</p><input></form>
        <p>{BODY[2]}</p></div><div class="comments">
        {f'<div class="c"><b>Reader</b><p>{_READER_COMMENT}</p></div>' * 9}</div></div>
        <div class="sidebar"><p>{_READER_COMMENT}</p></div></div><div class="footer">Imprint</div>""",
    "meaningless names": f"""<title>{TITLE}</title><body><div class="a1"><ul>{_NAV_LINKS_HTML}</ul></div>
        <div class="b7"><div class="k2"><h1>{TITLE}</h1>{_PARAGRAPHS_HTML}</div><div class="q9"><h3>Readers</h3>
        {f'<div class="z3"><div>Reader</div><p>{_READER_COMMENT}</p><a href="#">Reply</a></div>' * 4}</div>
        </div><div class="f0">Coast Post, Quay Street. <a href="/p">Privacy</a></div></body>""",
    "table": f"""<HTML><BODY><TABLE><TR><TD><A HREF=/>Home</A><BR><A HREF=/n>News</A>
        <TD><H1>{TITLE}</H1>{_PARAGRAPHS_HTML.replace("</p>", "")}<TD><UL>{_NAV_LINKS_HTML}</UL></TABLE>
        <DIV CLASS=copyright>Coast Post</DIV>""",
    "inside one form": f"""<body><form id="page" method="post"><div class="nav"><ul>{_NAV_LINKS_HTML}</ul>
        </div><div id="content"><h1>{TITLE}</h1>{_PARAGRAPHS_HTML}</div>
        <div id="footer">{_COOKIE_NOTICE}</div></form>""",
    "roles": f"""<body><div role="banner">Coast Post</div><div role="navigation">{_NAV_LINKS_HTML}</div>
        <div role="main"><h1>{TITLE}</h1>{_PARAGRAPHS_HTML}<div hidden>{_COOKIE_NOTICE}</div></div>
        <div role="complementary">{_READER_COMMENT}</div><div role="contentinfo">{_COOKIE_NOTICE}</div>""",
    "fragment": f"<h1>{TITLE}</h1>{_PARAGRAPHS_HTML}",
    "deep": "<div>" * 3_000 + f"<article><h1>{TITLE}</h1>{_PARAGRAPHS_HTML}",
}
