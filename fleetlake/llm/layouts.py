"""Generate synthetic labelled pages in common web layouts, filled with random words.

Pages that mark up their article provide their own labels, but do not generalize to pages that don't. These examples
cover both: semantic tags, generic elements with descriptive class names, elements without class names, and tables.
"""

import random
from collections.abc import Iterator

from fleetlake.llm.html_blocks import CONTENT, PART_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "header": "header",
    "footer": "footer",
    "form": "form",
}

# Each choice is repeated in proportion to its sampling weight.
_STYLES = ["semantic"] * 4 + ["named"] * 4 + ["anonymous"] * 2 + ["table"]
_PASSAGES = (
    ["paragraph"] * 14 + ["heading"] * 2 + ["list", "quote", "table"] + ["clutter"] * 2
)


class _PageGenerator:
    """Generates one random page and records its article's text blocks in `main`."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(_STYLES)
        self.main: list[str] = []

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def words(self, min_words: int, max_words: int) -> str:
        words = (
            "".join(self.random.choices("aeiounrstl", k=len(self.some(2, 8))))
            for _ in self.some(min_words, max_words)
        )
        return " ".join(words).capitalize()

    def prose(self) -> str:
        max_words = self.random.choice([4, 15, 40, 40, 80, 80, 150])
        return self.words(max_words // 4, max_words) + ("." if self.maybe(0.9) else "")

    def kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        first, space, rest = text.partition(" ")
        inner_html = (
            f"<a href=x>{first}</a> {rest}" if space and self.maybe(0.15) else text
        )
        return f"{inner_html}<br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"

    def part(self, name: str, inner_html: str) -> str:
        if self.style == "table":
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        if self.style == "semantic" and name in _SEMANTIC_TAGS and self.maybe(0.8):
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        if self.style == "anonymous" or (self.style == "named" and self.maybe(0.1)):
            return f"<div>{inner_html}</div>"
        tag = "section" if self.maybe(0.25) else "div"
        return f'<{tag} class="{self.random.choice(PART_KEYWORDS[name])}">{inner_html}</{tag}>'

    def links(self, max_words: int) -> str:
        links = [f"<a href=x>{self.words(1, max_words)}</a>" for _ in self.some(2, 7)]
        return (
            " | ".join(links)
            if self.maybe(0.3)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def remark(self) -> str:
        text = self.words(3, 25) + self.random.choice(
            ["", ".", ".", f". <a href=x>{self.words(1, 3)}</a>"]
        )
        return f"<p>{text}</p>" if self.maybe(0.5) else text

    def heading(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>" if self.maybe(0.6) else ""

    def sidebar(self) -> str:
        return self.heading() + self.random.choice(
            [self.links(9), self.remark(), f"<p>{self.prose()}"]
        )

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "li", "article"] if self.style == "semantic" else ["div", "li"]
        )
        body_tag = (
            'div class="text"' if self.style == "named" and self.maybe(0.3) else "p"
        )
        author = f"<div>{self.words(1, 3)}</div>" if self.maybe(0.6) else ""
        texts = (
            f"<{body_tag}>{self.prose()}</{body_tag.split()[0]}>"
            for _ in self.some(1, 5)
        )
        return self.heading() + "".join(
            f"<{tag}>{author}{text}</{tag}>" if author else text for text in texts
        )

    def clutter(self, probability: float, *names: str) -> str:
        builders = {
            "header": lambda: self.random.choice(
                [f"<h1>{self.words(1, 3)}</h1>", self.remark(), self.links(1)]
            ),
            "menu": lambda: self.links(2),
            "sidebar": self.sidebar,
            "form": lambda: f"<form>{self.remark()}<label>{self.words(1, 2)}</label><input></form>",
            "footer": lambda: self.random.choice(["© ", "© ", self.links(2), ""])
            + self.remark(),
            "comments": self.comments,
        }
        return "".join(
            self.part(name, builders.get(name, self.remark)())
            for name in names
            if self.maybe(probability)
        )

    def passage(self, paragraph_tag: str) -> str:
        kind = self.random.choice(_PASSAGES)
        if kind == "heading":
            heading = self.kept(
                self.random.choice(["h2", "h3", "h4"]), self.words(1, 8)
            )
            return heading + self.kept(paragraph_tag, self.prose())
        if kind == "list":
            tag = self.random.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self.kept('li', self.prose()) for _ in self.some(1, 4))}</{tag}>"
        if kind == "quote":
            return self.kept(
                self.random.choice(["blockquote", "pre", "figcaption", "div"]),
                self.prose(),
            )
        if kind == "table":
            return f"<table><tr>{''.join(self.kept('td', self.words(1, 6)) for _ in self.some(2, 4))}</tr></table>"
        if kind == "clutter":
            return self.clutter(
                1,
                self.random.choice(
                    ["advert", "advert", "sidebar", "notice", "form", "menu"]
                ),
            )
        return self.kept(paragraph_tag, self.prose())

    def article(self) -> str:
        paragraph_tag = self.random.choice(
            ["p", "br"] if self.style == "table" else ["p"] * 8 + ["div", "br"]
        )
        title = (
            self.kept("h1" if self.maybe(0.85) else "h2", self.words(1, 12))
            if self.maybe(0.9)
            else ""
        )
        passages = self.some(0, self.random.choice([2, 8, 20]))
        body = self.kept(paragraph_tag, self.prose()) + "".join(
            self.passage(paragraph_tag) for _ in passages
        )
        if self.maybe(0.15):
            body += f"<section>{''.join(self.passage(paragraph_tag) for _ in self.some(2, 4))}</section>"
        if self.maybe(0.3):
            body = self.part(CONTENT, body)
        body += self.clutter(0.15, "advert", "sidebar", "footer", "comments", "form")
        if self.style != "semantic":
            return self.part(CONTENT, title + body)
        tag = self.random.choice(["article", "article", "main"])
        return (
            f"<{tag}><header>{title}</header>{body}</{tag}>"
            if self.maybe(0.25)
            else f"<{tag}>{title}{body}</{tag}>"
        )

    def html(self) -> str:
        if self.maybe(0.04):
            return "".join(self.kept("p", self.prose()) for _ in self.some(1, 2))
        middle = self.clutter(0.3, "menu", "sidebar", "notice", "advert") + (
            self.article() if self.maybe(0.92) else ""
        )
        middle += self.clutter(0.45, "advert", "comments", "form", "sidebar")
        if self.maybe(0.4):
            # A wrapper's class can mention a page part without being that part, as in "with-sidebar".
            class_names = (
                ["", "content", "main", "with-sidebar"]
                if self.style in ("semantic", "named")
                else [""]
            )
            class_name = self.random.choice(class_names)
            tag = "main" if self.style == "semantic" and self.maybe(0.5) else "div"
            middle = f'<{tag} class="{class_name}">{middle}</{tag}>'
        top = self.clutter(0.7, "notice", "header", "menu")
        bottom = self.clutter(0.7, "footer", "notice")
        return f"<html><body>{top}{middle}{bottom}</body></html>"


def generate_example_pages(
    count: int, first_seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield the HTML and main text of `count` pages. The output is deterministic for each seed."""
    for seed in range(first_seed, first_seed + count):
        generator = _PageGenerator(seed)
        yield generator.html(), "\n".join(generator.main)
