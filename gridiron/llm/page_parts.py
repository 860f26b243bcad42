"""Labelled example pages, from which the main-text model learns.

Pages are put together from typical parts under many names and in many nestings.
``data-main`` marks an element as main text with all it holds, ``data-other`` the
contrary. Names, texts and links are made up.
"""

from __future__ import annotations

import random

WORDS = ("river stone market signal winter garden engine paper bridge forest season letter harbour window "
         "teacher record morning village silver culture question history science journey").split()

ARTICLES = ("<article data-main>{}</article>", "<main data-main>{}</main>", '<div class="post-content" data-main>{}</div>',
            '<div id="content" data-main>{}</div>', '<section class="story" data-main><div>{}</div></section>',
            '<div class="entry" data-main>{}</div>', "<div data-main>{}</div>", '<div role="main" data-main>{}</div>',
            '<article class="post" data-main><div class="body">{}</div></article>', "<td data-main>{}</td>")

# Pages with little or nothing but their text.
BARE = ("<body data-main>{}</body>", "<body><div data-main>{}</div></body>", "<html><body data-main>{}</body></html>",
        "<div data-main>{}</div>", "<article data-main><p>{}</p></article>", "<body><div><div data-main>{}</div></div></body>",
        '<nav><a href="/">{short}</a></nav><article data-main>{}</article><footer>{short}.</footer>',
        '<body><nav><a href="/">{short}</a></nav><div data-main>{}</div><footer>{long}</footer></body>')

MENUS = ("<nav>{links}</nav>", '<div class="menu">{links}</div>', '<ul id="navigation">{links}</ul>',
         '<div class="breadcrumbs">{links}</div>', '<div role="navigation">{links}</div>', "<div>{links}</div>")
TOPS = ("<header><h1>{title}</h1>{menu}</header>", '<div class="header"><p>{title}</p>{menu}</div>',
        '<div id="masthead"><h2>{title}</h2></div>{menu}', "{menu}", '<div role="banner">{title}</div>{menu}')
NOTICES = ('<div class="cookie-notice"><p>{long}</p><button>Accept</button></div>', '<div class="alert">{long}</div>',
           '<div class="ad">{long}</div>', '<div class="advert"><p>{long}</p></div>', '<div id="sponsored"><a href="/x">{short}</a></div>',
           '<div class="newsletter"><p>{long}</p><form><label>Mail</label><input></form></div>',
           '<section class="promo"><h3>{short}</h3><p>{long}</p></section>', '<div class="popup" role="dialog"><p>{long}</p></div>')
SIDES = ("<aside><h3>{short}</h3>{links}<p>{long}</p></aside>", '<div class="sidebar"><h4>{short}</h4><p>{long}</p>{links}</div>',
         '<div class="related"><h3>{short}</h3>{links}</div>', '<div id="right-widget"><p>{long}</p></div>',
         '<div role="complementary"><p>{long}</p></div>')
FORMS = ("<form><p>{long}</p><label>{short}</label><input></form>", '<div class="login"><form><p>{short}</p></form></div>',
         '<div class="search"><form><label>{short}</label></form></div>')
TALKS = ('<div class="comments"><h3>{short}</h3><div class="comment"><p>{long}</p></div><div class="comment"><p>{long}</p></div></div>',
         '<section id="comments"><ol><li><p>{long}</p></li><li><p>{long}</p></li></ol></section>',
         '<div class="discussion"><article class="comment"><p>{long}</p></article><article class="reply"><p>{long}</p></article></div>',
         '<ul class="responses"><li>{long}</li><li>{long}</li></ul>')
ENDS = ("<footer>&copy; {short} <p>{long}</p></footer>", '<div class="footer"><p>{long}</p>{links}</div>',
        '<div id="copyright">{short}</div>', '<div role="contentinfo"><p>{long}</p></div>', "<footer>{links}</footer>")
INSIDE = ('<div class="share" data-other>{links}</div>', '<div class="ad" data-other><p>{long}</p></div>',
          '<aside data-other><p>{long}</p></aside>', "<figure><figcaption>{long}</figcaption></figure>",
          '<div class="subscribe" data-other><p>{long}</p></div>')


def labelled_pages(count: int = 400, seed: int = 1) -> list[str]:
    """``count`` pages with their main text marked."""
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join(pick.choice(WORDS) for _ in range(pick.randint(low, high)))
        return text.capitalize()

    def sentence() -> str:
        return ". ".join(words(3, 12) for _ in range(pick.randint(1, 4))) + "."

    def fill(part: str) -> str:
        while "{long}" in part:
            part = part.replace("{long}", sentence(), 1)
        links = "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(pick.randint(2, 7)))
        return part.replace("{short}", words(1, 3)).replace("{links}", links)

    def body() -> str:
        parts = [f"<h{pick.randint(1, 2)}>{words(3, 9)}</h1>"] if pick.random() < 0.8 else []
        for _ in range(pick.randint(1, 9)):
            kind = pick.random()
            if kind < 0.72:
                text = sentence()
                parts.append(f"<p>{text if pick.random() < 0.8 else words(1, 4) + '.'}</p>")
            elif kind < 0.8:
                parts.append("<ul>" + "".join(f"<li>{words(2, 12)}</li>" for _ in range(pick.randint(2, 5))) + "</ul>")
            elif kind < 0.86:
                parts.append(f"<h2>{words(1, 6)}</h2>")
            elif kind < 0.9:
                parts.append(f"<blockquote><p>{sentence()}</p></blockquote>")
            elif kind < 0.93:
                parts.append(f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>")
            else:
                parts.append(fill(pick.choice(INSIDE)))
        return "".join(parts)

    pages = []
    for _ in range(count):
        maybe = lambda parts, share: fill(pick.choice(parts)) if pick.random() < share else ""
        menu = fill(pick.choice(MENUS))
        top = pick.choice(TOPS).replace("{title}", words(1, 4)).replace("{menu}", menu)
        article = pick.choice(ARTICLES).replace("{}", body())
        talk = maybe(TALKS, 0.4)
        if talk and pick.random() < 0.4:  # comments inside the article's own element
            close = article.rindex("</")
            article = article[:close] + talk.replace(">", " data-other>", 1) + article[close:]
            talk = ""
        middle = [article, maybe(SIDES, 0.5), talk, maybe(FORMS, 0.2)]
        if pick.random() < 0.3:
            middle[0], middle[1] = middle[1], middle[0]
        inner = "".join(middle)
        if pick.random() < 0.5:
            inner = f'<div class="{pick.choice(("wrapper", "container", "page", "row"))}">{inner}</div>'
        pages.append(f"<html><head><title>{words(2, 5)}</title></head><body>{top}{maybe(NOTICES, 0.6)}{inner}"
                     f"{maybe(NOTICES, 0.2)}{maybe(ENDS, 0.9)}</body></html>")
    for _ in range(count // 2):
        text = pick.choice((sentence, body, lambda: words(2, 4) + "."))()
        pages.append(fill(pick.choice(BARE)).replace("{}", text))
    return pages
