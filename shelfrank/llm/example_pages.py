"""Labelled pages to train the block labeller on.

Real pages differ in their tags and class names but share their parts.  Each
example puts a few of these parts around an article, with names that web
pages commonly give them, with meaningless names, or without any.
"""

from __future__ import annotations

import random

MAIN = "content main article-body post entry story text page-content post-content article".split()
AROUND = {
    "nav": "nav menu navbar breadcrumb main-menu navigation topnav",
    "header": "header site-header top masthead branding toolbar",
    "footer": "footer site-footer bottom copyright legal colophon",
    "aside": "sidebar widget related aside recommended trending",
    "div ad": "ad ads advert advertisement banner sponsored promo",
    "div notice": "cookie notice consent gdpr popup alert newsletter subscribe paywall",
    "form": "login search signup contact form subscribe-form",
    "section": "comments comment replies discussion respond comment-list disqus",
    "div share": "share social author-box tags meta byline pagination",
}
PHRASES = {
    "footer": "© all rights reserved · privacy policy terms imprint contact",
    "div notice": "we use cookies to improve your experience accept settings",
    "form": "name email password send search login submit",
    "section": "reply comments leave a comment says likes report",
    "div ad": "advertisement sponsored buy now sale offer free shipping",
    "div share": "share tweet print tags posted by next previous",
    "nav": "home about contact products news login",
}


def _words(rng: random.Random, low: int, high: int) -> str:
    letters = "ent ion ar la the of and de que ver ung sch est ou to in as no al re mi ta so ge ba".split()
    words = ["".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice(".....!?,:") if words else ""


def _named(rng: random.Random, tag: str, names: list[str]) -> tuple[str, str]:
    kind = rng.random()
    name = rng.choice(names) if kind < 0.7 else "".join(rng.choices("bcdfgklmnprst", k=5))
    return (f'<{tag} {rng.choice(("class", "class", "id"))}="{name}">' if kind < 0.85 else f"<{tag}>"), f"</{tag}>"


def _around(rng: random.Random, part: str) -> str:
    own = part.split()[0]
    names = AROUND[part].split()
    tag = own if rng.random() < 0.5 else rng.choice(("div", "div", "section", "ul"))
    begin, end = _named(rng, tag, names)
    if tag != own or own == "div":  # a plain container needs its telling name
        begin = f'<{tag} class="{rng.choice(names)}">'
    phrase = PHRASES.get(part, "").split()
    inner = ""
    for _ in range(rng.randint(1, 6)):
        text = _words(rng, 1, rng.choice((3, 8, 25, 60)))
        if phrase and rng.random() < 0.5:
            text = " ".join(rng.sample(phrase, min(len(phrase), 3))) + " " + text
        style = rng.choice(("{}", "{}", "<p>{}</p>", "<li><a href='/x'>{}</a></li>", "<div>{}</div>", "<span>{}</span><br>", "<h3>{}</h3>", "<a href='/y'>{}</a>"))
        inner += style.format(text)
    return begin + inner + end


def example_page(rng: random.Random) -> tuple[str, str, str]:
    """An HTML page in three pieces: what precedes the article, the article, and the rest."""
    blocks = [f"<h1>{_words(rng, 1, 12)}</h1>"] if rng.random() < 0.8 else []
    if blocks and rng.random() < 0.2:
        blocks = [f"<header>{blocks[0]}</header>"]
    for _ in range(rng.randint(1, rng.choice((8, 14, 40)))):
        text = _words(rng, 1, rng.choice((2, 10, 40, 120)))
        if rng.random() < 0.1:
            text = " ".join(text.split()[:1] * rng.randint(2, 30))
        style = rng.choices(("<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<p><b>{}<br>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<p><a href='/z'>{}</a></p>"), (9, 3, 2, 2, 1, 1, 1, 1, 1, 1))[0]
        blocks.append(style.format(text))
    parts = list(AROUND)
    within = [_around(rng, rng.choice(("div ad", "div share", "section"))) for _ in range(rng.choice((0, 0, 0, 1)))]
    tag = rng.choice(("article", "article", "main", "div", "section"))
    begin, end = _named(rng, tag, MAIN)
    if tag in ("div", "section"):
        begin = f'<{tag} class="{rng.choice(MAIN)}">'
    before = "".join(_around(rng, p) for p in rng.sample(parts, rng.randint(0, 3)))
    after = "".join(_around(rng, p) for p in rng.sample(parts, rng.randint(0, 3)))
    return f"<html><head><title>{_words(rng, 1, 5)}</title></head><body>{before}{begin}", "".join(blocks), "".join(within) + f"{end}{after}</body></html>"
