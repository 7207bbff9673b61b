"""Generate labelled training pages by rendering a known article in a random site layout.

Only pages that identify their article with semantic markup come labelled, and a model trained on
those alone would rely entirely on that markup. Re-rendering the same articles with only class names,
or in plain divs, teaches it the other signals as well.
"""

from collections.abc import Sequence
from html import escape
from random import Random

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et".split()
_LANDMARKS, _CLASS_NAMES, _BARE = range(3)


def typeset(paragraphs: Sequence[str], seed: int) -> tuple[str, str]:
    """Render ``paragraphs`` (or filler text if empty) as a page, and return its HTML and main text."""
    layout = _Layout(Random(seed))
    return layout.page(paragraphs), "\n".join(layout.main_text)


class _Layout:
    def __init__(self, rng: Random) -> None:
        self.main_text: list[str] = []
        self._random = rng
        self._style = rng.choice((_LANDMARKS, _CLASS_NAMES, _BARE))
        self._paragraph_tag = "p" if rng.random() < 0.85 else "div"

    def page(self, paragraphs: Sequence[str]) -> str:
        if self._random.random() < 0.05:
            return self._story(paragraphs)
        logo = self._tag(self._random.choice(("div", "h1", "p")), self._link(2))
        header = self._region(
            "header",
            "masthead",
            logo + self._maybe(0.4, self._tag("p", self._words(3, 8))),
        )
        menu = self._region("nav", "menu", self._links(2))
        notice = self._maybe(
            0.5, self._region("div", "cookie-notice", self._loose(self._prose(6, 25)))
        )
        advert = self._maybe(0.5, self._advert())
        related = self._tag("h3", self._words(1, 3)) + self._links(7)
        sidebar = self._region(
            "aside",
            "sidebar",
            related + self._maybe(0.5, self._loose(self._prose(5, 30))),
        )
        copyright_notice = self._loose(self._maybe(0.7, "&copy; ") + self._prose(3, 15))
        footer = self._region(
            "footer", "footer", self._maybe(0.5, self._links(2)) + copyright_notice
        )
        columns = [
            self._maybe(0.6, sidebar),
            self._story(paragraphs) + self._maybe(0.5, self._comments()),
        ]
        self._random.shuffle(columns)
        body = self._wrapped("".join(columns))
        prefix, suffix = self._random.choice(((notice, ""), ("", notice)))
        return self._wrapped(
            prefix + self._maybe(0.7, header) + menu + advert + body + footer + suffix
        )

    def _story(self, paragraphs: Sequence[str]) -> str:
        if not paragraphs and self._random.random() < 0.04:
            return ""
        headline = (
            self._content("h1", self._words(3, 10))
            if self._random.random() < 0.85
            else ""
        )
        filler = (self._prose(2, 110) for _ in range(self._random.randint(1, 10)))
        body = "".join(
            self._paragraph(text) + self._insert() for text in paragraphs or filler
        )
        if self._style == _LANDMARKS and self._random.random() < 0.3:
            headline = self._tag("header", headline)
        inner_html = (
            headline + self._wrapped(body) + self._maybe(0.15, self._comments())
        )
        return self._region(
            self._random.choice(("article", "main")), "post-content", inner_html
        )

    def _paragraph(self, text: str) -> str:
        self.main_text.append(text)
        words = escape(text).split(" ")
        if len(words) > 6 and self._random.random() < 0.3:
            words[2:5] = [self._tag("a", " ".join(words[2:5]))]
        return self._tag(
            self._paragraph_tag if self._random.random() < 0.95 else "div",
            " ".join(words),
        )

    def _insert(self) -> str:
        """Generate an optional block of article content or boilerplate to follow a paragraph."""
        match self._random.randrange(24):
            case 0 | 1:
                return self._content("h2", self._words(1, 7))
            case 2:
                return self._tag(
                    "ul",
                    "".join(self._content("li", self._words(1, 14)) for _ in range(3)),
                )
            case 3:
                return self._tag(
                    "table",
                    "".join(self._content("td", self._words(1, 4)) for _ in range(4)),
                )
            case 4:
                return self._tag("blockquote", self._content("p", self._prose(5, 40)))
            case 5:
                heading = self._content("h2", self._words(1, 7))
                return self._tag(
                    "section", heading + self._content("p", self._prose(20, 150))
                )
            case 6:
                return self._advert()
            case 7:
                return self._region("aside", "share-tools", self._links(2))
            case 8:
                return self._tag("form", self._loose(self._prose(4, 15)) + "<input>")
            case 9:
                return self._links(7)
        return ""

    def _comments(self) -> str:
        comments = (
            self._tag(
                "div",
                self._tag("div", self._link(2)) + self._tag("p", self._prose(3, 60)),
            )
            for _ in range(self._random.randint(1, 8))
        )
        return self._region(
            "div", "comments", self._tag("h3", self._words(1, 2)) + "".join(comments)
        )

    def _advert(self) -> str:
        return self._region(
            "div", "advert", self._random.choice((self._prose(2, 14), self._link(8)))
        )

    def _region(self, landmark: str, class_name: str, inner_html: str) -> str:
        if self._style == _LANDMARKS and landmark != "div":
            return self._tag(landmark, inner_html)
        use_class = self._style == _LANDMARKS or (
            self._style == _CLASS_NAMES and self._random.random() < 0.9
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if use_class
            else self._tag("div", inner_html)
        )

    def _content(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        is_linked = tag != "li" and self._random.random() < 0.1
        return self._tag(tag, self._tag("a", text) if is_linked else text)

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 7))]
        list_html = self._tag("ul", "".join(self._tag("li", link) for link in links))
        return self._random.choice((list_html, " | ".join(links)))

    def _link(self, max_words: int) -> str:
        return self._tag("a", self._words(1, max_words).upper())

    def _loose(self, text: str) -> str:
        return self._random.choice((text, self._tag("p", text)))

    def _wrapped(self, inner_html: str) -> str:
        return self._random.choice((inner_html, self._tag("div", inner_html)))

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._random.random() < probability else ""

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "."

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        ).capitalize()

    @staticmethod
    def _tag(name: str, inner_html: str) -> str:
        return f"<{name}>{inner_html}</{name}>"
