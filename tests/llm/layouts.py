"""Synthetic HTML page templates. `{title}` and `{body}` are placeholders for the article."""

MENU = '<ul><li><a href="/">Home</a><li><a href="/n">World</a><li><a href="/c">Contact</a></ul>'
LINKS = '<a href="/1">First other story</a> | <a href="/2">Second other story</a>'
ABOUT_TEXT = "Our team has written about gardens and kitchens for many years, and still enjoys it."
COOKIE_NOTICE = (
    "We use cookies to make this site better. By staying here you agree to that."
)
READER_COMMENT = (
    "I read this twice and I still do not agree with the second half, to be honest."
)
COPYRIGHT_NOTICE = "&copy; 2020 Example Press. All rights reserved."

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Example Press</a></h1><nav>{MENU}</nav></header>
        <div role="dialog"><p>{COOKIE_NOTICE}</p><button>Accept</button></div>
        <main><article><header><h1>{{title}}</h1></header>{{body}}
        <aside><p>{ABOUT_TEXT}</p></aside><footer><p>{COPYRIGHT_NOTICE}</p></footer></article>
        <section id="comments"><h2>Comments</h2>{f"<article><p>{READER_COMMENT}</p></article>" * 40}
        <form><label>Your name</label><input><textarea>Write here</textarea></form></section></main>
        <aside><article><h2>Teaser</h2><p>{ABOUT_TEXT}</p></article></aside><footer>{COPYRIGHT_NOTICE}</footer>""",
    "named divs": f"""<div class="page has-sidebar"><div id="siteHeader">{ABOUT_TEXT}</div>
        <div class="top-menu">{MENU}</div><div class="cookie_bar">{COOKIE_NOTICE}</div>
        <div class="content-sidebar-wrap"><div class="post"><h1>{{title}}</h1>
        <div class="entry-content">{{body}}<div class="ad-slot"><p>{ABOUT_TEXT}</p></div>
        <div class="share">{LINKS}</div></div></div><div id="sidebar"><p>{ABOUT_TEXT}</p></div></div>
        <div class="comment"><p>{READER_COMMENT}</p></div><div class="site-footer">{COPYRIGHT_NOTICE}</div></div>""",
    "nameless divs": f"""<div class="x1">{MENU}</div><div class="x2">{COOKIE_NOTICE}</div>
        <div class="x3"><div class="x4"><h1>{{title}}</h1>{{body}}</div>
        <div class="x5"><h3>About</h3><p>{ABOUT_TEXT}</p>{MENU}</div></div>
        <div class="x6">{f'<div class="x7"><b>Reader</b><p>{READER_COMMENT}</p></div>' * 9}</div>
        <div class="x8"><p>{COPYRIGHT_NOTICE}</p></div>""",
    "bare divs": f"""<div>{LINKS}</div><div><div><h1>{{title}}</h1><div>{{body}}</div></div>
        <div><h3>Replies</h3>{f"<div><p>{READER_COMMENT}</p></div>" * 5}</div></div><div>{COPYRIGHT_NOTICE}</div>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{MENU}<p>{ABOUT_TEXT}
        <td><h1>{{title}}</h1>{{body}}<tr><td colspan=2><font size=1>{COPYRIGHT_NOTICE}</font></table>""",
    "flat": f"<div>{LINKS}</div><h1>{{title}}</h1>{{body}}{MENU}<div>{COPYRIGHT_NOTICE}</div>",
    "main only": f"""<nav>{MENU}</nav><main><h1>{{title}}</h1><div>{{body}}</div>
        <div><h3>Replies</h3><div><p>{READER_COMMENT}</p></div></div></main><div>{ABOUT_TEXT}</div>""",
    "one form": f"""<form id="page"><div class="menu">{MENU}</div>
        <div id="content"><h2>{{title}}</h2>{{body}}</div><div id="footer">{COPYRIGHT_NOTICE}</div></form>""",
    "teasers": f"""<div>{f'<article><h3><a href="/t">More</a></h3><p>{ABOUT_TEXT}</article>' * 3}</div>
        <h1>{{title}}</h1><article>{{body}}<div>{MENU}</div></article><p>{COPYRIGHT_NOTICE}</p>""",
}


def render_page(layout: str, title: str, paragraphs: list[str]) -> str:
    body = "".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs)
    rendered = LAYOUTS[layout].format(title=title, body=body)
    return f"<!DOCTYPE html><html><head><title>{title} | Example Press</title><body>{rendered}"
