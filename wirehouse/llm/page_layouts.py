"""Generate training pages with exact labels by rendering known articles in synthetic layouts.

Crawled pages that can be labelled automatically all use semantic markup. These layouts also render
the same articles with class-based or unmarked regions, surrounded by typical boilerplate.
"""

from html import escape
from random import Random

# Maps each region to its semantic tag and commonly used CSS class names.
_REGIONS = {
    "masthead": ("header", ("header", "site-header", "masthead")),
    "menu": ("nav", ("menu", "navbar", "main-nav", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "consent", "alert")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo")),
    "share": ("div", ("share", "social")),
    "sidebar": ("aside", ("sidebar", "widget", "related-content")),
    "form": ("form", ("newsletter", "search", "signup")),
    "comments": ("section", ("comments", "responses", "discussion")),
    "footer": ("footer", ("footer", "site-footer", "copyright")),
    "article": (
        "article",
        ("post", "entry-content", "story", "article-body", "content"),
    ),
}


class Layout:
    """A randomized page layout. Boilerplate words are sampled from `filler`."""

    def __init__(self, rng: Random, filler: list[str]):
        self._random = rng
        self._filler = " ".join(filler).split()
        self._style = rng.choice(("semantic", "semantic", "classes", "classes", "bare"))

    def page(self, lines: list[str]) -> str:
        """Render an HTML page with one article block per entry in `lines`."""
        top_html = self._some(0.6, "notice", "masthead", "menu", "advert") + self._some(
            0.2, "sidebar"
        )
        main_html = self._region("article", self._article(lines)) + self._some(
            0.5, "comments"
        )
        wrappers = ["{}", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
        wrappers += ["<main>{}</main>"] * (self._style == "semantic")
        main_html = self._random.choice(wrappers).format(main_html)
        bottom_html = self._some(0.5, "sidebar", "advert", "form") + self._some(
            0.9, "footer"
        )
        return f"<html><body>{top_html}{main_html}{bottom_html}</body></html>"

    def _article(self, lines: list[str]) -> str:
        blocks = [self._block(escape(line)) for line in lines]
        if len(lines[0]) < 200 and self._random.random() < 0.85:
            headline = f"<h1>{escape(lines[0])}</h1>"
            is_wrapped = self._style == "semantic" and self._random.random() < 0.3
            blocks[0] = f"<header>{headline}</header>" if is_wrapped else headline
        if self._style != "bare":
            boilerplate = self._some(0.2, "advert", "sidebar")
            blocks.insert(self._random.randint(1, len(blocks)), boilerplate)
            blocks.append(self._some(0.15, "share", "form", "footer", "comments"))
        body_template = self._random.choice(
            ("{}", "{}", "<div>{}</div>", "<section>{}</section>")
        )
        return blocks[0] + body_template.format("".join(blocks[1:]))

    def _block(self, text: str) -> str:
        first_word, space, rest = text.partition(" ")
        variants = [
            *[f"<p>{text}</p>"] * 10,
            f'<p><a href="/">{first_word}</a>{space}{rest}</p>',
            f"<blockquote><p>{text}</p></blockquote>",
            f"<ul><li>{text}</li></ul>",
            f"<div>{text}</div>",
            f"<pre>{text}</pre>",
        ]
        if len(text) < 80:
            variants += [
                f"<h2>{text}</h2>",
                f"<h3>{text}</h3>",
                f"<ol><li>{text}</ol>",
            ] * 2
            variants.append(f"<table><tr><td>{text}</td></tr></table>")
        return self._random.choice(variants)

    def _some(self, probability: float, *regions: str) -> str:
        selected = (name for name in regions if self._random.random() < probability)
        return "".join(self._region(name, self._clutter(name)) for name in selected)

    def _region(self, name: str, content: str) -> str:
        tag, classes = _REGIONS[name]
        if self._style == "bare":
            return f"<div>{content}</div>"
        if self._style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{content}</{tag}>"
        tag = tag if self._style == "semantic" else "div"
        return f'<{tag} class="{self._random.choice(classes)}">{content}</{tag}>'

    def _clutter(self, name: str) -> str:
        match name:
            case "masthead":
                return f'<a href="/">{self._words(1, 3)}</a><p>{self._words(0, 8)}</p>'
            case "menu" | "share":
                return self._links(2)
            case "sidebar":
                return f"<h3>{self._words(1, 3)}</h3><p>{self._words(0, 60)}</p>{self._links(9)}"
            case "form":
                return f"<p>{self._words(3, 15)}</p><label>{self._words(1, 2)}</label><input>"
            case "comments":
                tag = self._random.choice(
                    ["div", "li"] + ["article"] * (self._style == "semantic")
                )
                comments = (
                    f"<{tag}><b>{self._words(1, 2)}</b><p>{self._words(4, 120)}</p></{tag}>"
                    for _ in range(self._random.randint(1, 6))
                )
                return f"<h2>{self._words(0, 2)}</h2>{''.join(comments)}"
            case "footer":
                return f"&copy; {self._words(2, 25)}{self._random.choice(('', self._links(2)))}"
        template = self._random.choice(("{}", "<p>{}</p>", '<a href="/">{}</a>'))
        return template.format(self._words(3, 40))

    def _links(self, max_words: int) -> str:
        count = self._random.randint(2, 7)
        items = (
            f'<li><a href="/">{self._words(1, max_words)}</a></li>'
            for _ in range(count)
        )
        return f"<ul>{''.join(items)}</ul>"

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._filler, k=self._random.randint(min_words, max_words)
        )
        is_sentence = len(words) > 3 and self._random.random() < 0.7
        return escape(" ".join(words).rstrip(".")) + "." * is_sentence
