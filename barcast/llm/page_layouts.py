"""Labelled example pages that the main-text model is trained on.

Each page combines common layouts of an article with common surroundings.
Elements of the article carry the attribute ``data-main``. The words are drawn
at random; only structure, names and text amounts matter.
"""

from __future__ import annotations

import random

ARTICLES = [
    "<article data-main>{head}{body}</article>", "<main><article data-main>{head}{body}</article></main>",
    "<main data-main>{head}{body}</main>", "<div class='content' data-main>{head}{body}</div>",
    "<div id='main-content'><div class='post-body entry-content' data-main>{head}{body}</div></div>",
    "<section class='article-text' data-main>{head}{body}</section>", "<div class='story' data-main>{head}{body}</div>",
    "<article><header data-main>{head}</header><div class='text' data-main>{body}</div>{inside}</article>",
    "<div role='main'><div data-main>{head}{body}</div>{inside}</div>", "<article><div data-main>{head}{half}</div>{inside}<div data-main>{body}</div></article>",
]
BEFORE = [
    "<nav><ul>{links}</ul></nav>", "<header class='site-header'><a href='/'>{few}</a><nav>{links}</nav></header>", "<ul class='menu'>{links}</ul>",
    "<div class='cookie-notice banner'><p>{short}</p><button>{few}</button></div>", "<div class='ad'>{short}</div>", "<div id='top-advert' class='advertisement'>{short}</div>",
    "<div class='breadcrumb'>{links}</div>", "<form class='search'><label>{few}</label><input><button>{few}</button></form>", "<header><h1>{few}</h1><p>{few}</p></header>",
    "<div class='notice alert'>{short}</div>", "<div class='navbar'>{links}</div>", "<div class='promo sponsored'><p>{short}</p></div>", "<div class='cookie-consent'>{short}</div>",
]
AFTER = [
    "<footer>&copy; {short}</footer>", "<footer><p>{short}</p><ul>{links}</ul></footer>", "<aside><h3>{few}</h3><ul>{links}</ul></aside>",
    "<aside class='sidebar'><p>{short}</p>{links}</aside>", "<div class='sidebar widget'><h3>{few}</h3><p>{short}</p></div>",
    "<section id='comments'><h2>{few}</h2>{comments}</section>", "<div class='comments comment-list'>{comments}</div>", "<div class='related-posts'><h3>{few}</h3><ul>{links}</ul></div>",
    "<form class='newsletter signup'><p>{short}</p><input><button>{few}</button></form>", "<div class='footer copyright'>{short}</div>", "<div class='share social'>{links}</div>",
    "<div class='pagination'>{links}</div>",
]
INSIDE = ["<div class='ad'>{short}</div>", "<div class='advert'><p>{short}</p></div>", "<div class='share'>{links}</div>", "<aside>{short}</aside>", "<ul class='tags'>{links}</ul>", "",
          "<section class='comments'>{comments}</section>", "<form><label>{few}</label><button>{few}</button></form>", "<footer>{few}</footer>"]
PARTS = ["<p>{long}</p>"] * 8 + ["<p>{few}</p>", "<h2>{few}</h2>", "<ul><li>{short}</li><li>{short}</li></ul>", "<blockquote><p>{short}</p></blockquote>",
                                 "<p>{short} <a href='#'>{few}</a> {long}</p>", "<table><tr><td>{few}</td><td>{few}</td></tr></table>", "<pre>{short}</pre>", "<div>{long}</div>", "{long}<br>{short}"]


def example_pages(count: int = 600, seed: int = 1) -> list[str]:
    """Labelled pages; equal arguments give equal pages."""
    rnd = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rnd.choice("aeinorst") for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(low, high)))

    def fill(pattern: str, **more: str) -> str:
        for name, make in (
            ("links", lambda: "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(rnd.randint(2, 8)))),
            ("comments", lambda: "".join(f"<div class='comment'><b>{words(1, 2)}</b><p>{words(3, 60)}</p></div>" for _ in range(rnd.randint(1, 5)))),
            ("few", lambda: words(1, 6)), ("short", lambda: words(5, 25)), ("long", lambda: words(20, 150)), *((k, lambda v=v: v) for k, v in more.items())):
            while "{" + name + "}" in pattern:
                pattern = pattern.replace("{" + name + "}", make(), 1)
        return pattern

    def parts() -> str:
        return "".join(fill(rnd.choice(PARTS)) for _ in range(rnd.randint(1, 9)))

    def some(patterns: list[str]) -> str:
        return "".join(map(fill, rnd.sample(patterns, rnd.randint(1, 4))))

    return [
        f"<html><body>{some(BEFORE)}" + fill(rnd.choice(ARTICLES), inside=fill(rnd.choice(INSIDE)), half=parts(), body=parts(), head=f"<h1>{words(2, 12)}</h1>")
        + f"{some(AFTER)}</body></html>" for _ in range(count)]
