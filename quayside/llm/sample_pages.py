"""Made-up pages with known main text, to train the extraction model on.

Each page is put together from parts that real sites have, under class names that real
sites use. Elements of the article carry a mark that is removed before they are measured.
"""

from __future__ import annotations

import random

WORDS = """time year people way day man thing woman life child world school state family student group country problem hand
part place case week company system program question work government number night point home water room mother area money
story fact month lot right study book eye job word business issue side kind head house service friend father power hour""".split()

BOILERPLATE = {
    "menu": ['<nav>{menu}</nav>', '<div class="menu">{menu}</div>', '<ul id="main-nav">{items}</ul>', '<div class="breadcrumbs">{links}</div>'],
    "header": ['<header><h2>{short}</h2>{links}</header>', '<div id="masthead">{short} {links}</div>', '<div class="site-header"><p>{short}</p></div>'],
    "footer": ['<footer>&copy; {short} &middot; {sentence}</footer>', '<div class="footer"><p>{sentence}</p>{links}</div>', '<div id="colophon">{short}</div>'],
    "side": ['<aside><h3>{short}</h3><p>{sentence}</p>{menu}</aside>', '<div class="sidebar"><h3>{short}</h3>{menu}</div>', '<section class="related-posts"><h2>{short}</h2>{menu}</section>', '<div class="widget"><p>{text}</p></div>'],
    "notice": ['<div class="cookie-notice"><p>{sentence}</p><button>{short}</button></div>', '<div id="gdpr-consent">{sentence}</div>', '<div role="dialog" class="newsletter-popup"><p>{sentence}</p></div>', '<div class="notice">{sentence}</div>'],
    "advert": ['<div class="ad">{sentence}</div>', '<div class="ad">{text}</div>', '<div class="sponsored"><a href="#">{sentence}</a></div>', '<div id="ad-banner"><p>{sentence}</p></div>', '<section class="promo"><p>{text}</p></section>'],
    "form": ['<form><label>{short}</label><input name="q"><p>{sentence}</p></form>', '<form class="search"><input>{short}</form>'],
    "comment": ['<section class="comments"><h2>{short}</h2><div class="comment"><p>{text}</p></div><div class="comment"><p>{text}</p></div></section>',
                '<div id="comments"><ol><li><p>{text}</p></li><li><p>{sentence}</p></li></ol></div>', '<div class="disqus-thread"><article class="comment"><p>{text}</p></article></div>'],
}
ARTICLES = ["<article data-main>{0}</article>", "<main data-main>{0}</main>", "<main><article data-main>{0}</article></main>",
            '<div class="post-content" data-main>{0}</div>', '<div id="content"><div class="entry" data-main>{0}</div></div>',
            '<div class="story" data-main>{0}</div>', '<div class="wrap"><div class="col" data-main>{0}</div></div>',
            '<section class="article-body" data-main>{0}</section>', "<div data-main>{0}</div>"]
BLOCKS = ["<p>{text}</p>"] * 8 + ["<p><b>{sentence}<br>", "<h2>{short}</h2>", "<ul><li>{sentence}</li><li>{sentence}</li></ul>",
                                 "<blockquote><p>{text}</p></blockquote>", "<p>{sentence} <a href='#'>{short}</a> {sentence}</p>",
                                 "<pre>{sentence}</pre>", "<table><tr><td>{short}</td><td>{short}</td></tr></table>", "<p>{short}</p>"]


def _fill(rng: random.Random, part: str) -> str:
    short = lambda: " ".join(rng.choices(WORDS, k=rng.randint(1, 5))).capitalize()
    sentence = lambda: " ".join(rng.choices(WORDS, k=rng.randint(5, 20))).capitalize() + "."
    items = lambda: "".join(f'<li><a href="#">{short()}</a></li>' for _ in range(rng.randint(3, 9)))
    makers = {"{short}": short, "{sentence}": sentence, "{text}": lambda: " ".join(sentence() for _ in range(rng.randint(2, 9))),
              "{items}": items, "{menu}": lambda: f"<ul>{items()}</ul>",
              "{links}": lambda: " | ".join(f'<a href="#">{short()}</a>' for _ in range(rng.randint(2, 6)))}
    for name, make in makers.items():
        while name in part:
            part = part.replace(name, make(), 1)
    return part


def sample_page(seed: int) -> str:
    """A page whose article element has the attribute ``data-main``; boilerplate may also stand
    inside of the article, then with the attribute ``data-other``."""
    rng = random.Random(seed)
    body = "<h1>{short}</h1>" * (rng.random() < 0.8) + "".join(rng.choices(BLOCKS, k=rng.choice([1, 2, 4, 8, 16])))
    other = lambda kind: rng.choice(BOILERPLATE[kind])
    if rng.random() < 0.3:
        body += other(rng.choice(["advert", "side", "notice", "comment", "form"])).replace(">", " data-other>", 1)
    above = [other(k) for k in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
    below = [other(k) for k in ("side", "comment", "advert", "form", "notice", "footer") if rng.random() < 0.5]
    rng.shuffle(above)
    page = "".join(above) + rng.choice(ARTICLES).format(body) + "".join(below)
    page = f'<div class="{rng.choice(["page", "container", "wrapper", "site"])}">{page}</div>' if rng.random() < 0.4 else page
    return f"<!DOCTYPE html><html><head><title>t</title></head><body>{_fill(rng, page)}</body></html>"
