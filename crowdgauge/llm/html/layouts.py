"""Generate synthetic HTML pages with labeled main content to train the default extractor.

Pages vary in layout and identify their sections by semantic tags, descriptive class names or opaque
class names. Main content and boilerplate share the same random vocabulary, so the decision trees
can learn only from structure.
"""

from __future__ import annotations

from functools import partial
from random import Random

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar top head hd"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs pagination links tags"),
    "footer": ("footer", "footer site-footer colophon legal bottom ft"),
    "sidebar": ("aside", "sidebar side rail widget-area secondary col-right extra"),
    "related": (
        "aside",
        "related related-posts recommended popular more-stories teasers",
    ),
    "advert": ("div", "ad ads advert ad-slot sponsored promo banner"),
    "notice": ("div", "cookie-banner consent notice alert modal paywall gdpr"),
    "comments": (
        "section",
        "comments comment-list discussion responses thread reactions",
    ),
    "comment": ("article", "comment comment-body reply item post entry"),
    "byline": ("div", "byline post-meta author share social-links entry-meta"),
    "main": ("main", "main content main-content primary col-left container"),
    "article": ("article", "article post entry story content post-content text"),
    "body": ("div", "article-body entry-content story-text prose body inner"),
    "title": ("header", "entry-header post-header headline title intro"),
    "page": (
        "div",
        "page wrapper container layout row app has-sidebar with-ads nav-open",
    ),
}
_SYLLABLES = "a an be co de el en er in is la ma ne on or ra se ta th ti un ve".split()


class _PageGenerator:
    def __init__(self, rng: Random, vocabulary: list[str]) -> None:
        self._random, self._words = rng, vocabulary
        self._naming = rng.choice(
            ["tags", "tags", "classes", "classes", "opaque", "mixed"]
        )
        self._clutter = rng.choice([0.15, 0.5, 1, 1.5])
        self._paragraph_words = rng.choice([4, 12, 30, 60, 120])
        self._paragraph_tag = rng.choice(["p"] * 6 + ["div"])
        self._paragraph_wrappers = rng.choice([0] * 10 + [1, 2])
        self._paragraph_links = rng.choice([0] * 8 + [0.15, 0.3])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, build) -> str:
        return build() if self._chance(probability * self._clutter) else ""

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, max_words: int) -> str:
        return " ".join(
            self._random.choices(self._words, k=self._random.randint(1, max_words))
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._phrase(max_words).rstrip(".,")}</a>'

    def _prose(self, avg_words: int) -> str:
        text = self._phrase(1 + int(self._random.expovariate(1 / (2 * avg_words))))
        if self._chance(0.1):
            return text.replace(".", "").replace(",", "")
        if self._chance(0.25):
            inline_html = self._random.choice(
                [self._link(4), f"<b>{self._phrase(4)}</b>"]
            )
            return f"{text} {inline_html} {self._phrase(avg_words)}."
        return f"{text}."

    def _opening(self, section: str) -> str:
        """Return the tag name and attributes of a start tag for `section`."""
        tag, class_names = _PAGE_SECTIONS[section]
        naming = self._naming
        if naming == "mixed":
            naming = self._random.choice(["tags", "classes", "opaque"])
        if naming == "opaque":
            return self._random.choice(
                ["div", f'div class="x{self._random.randrange(999)}"']
            )
        if naming == "tags" and tag not in ("div", "section"):
            return tag
        class_name = self._random.choice(class_names.split())
        return f'{self._random.choice(["div", "div", "section"])} class="{class_name}"'

    def _wrap(self, start_tag: str, content: str, is_main: bool | None = None) -> str:
        label_attr = "" if is_main is None else f' data-main="{is_main:d}"'
        return f"<{start_tag}{label_attr}>{content}</{start_tag.split()[0]}>"

    def _noise(self, section: str, content: str) -> str:
        return self._wrap(self._opening(section), content, is_main=False)

    def _blurb(self, avg_words: int = 15) -> str:
        if self._chance(0.5):
            return self._prose(avg_words)
        return self._several(1, 2, lambda: f"<p>{self._prose(avg_words)}</p>")

    def _caption(self) -> str:
        return self._wrap(self._random.choice(["h2", "h3", "h4"]), self._phrase(3))

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.35):
            return self._several(2, 7, lambda: f"{self._link(max_words)} | ")
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _menu(self) -> str:
        return self._noise("menu", self._links())

    def _advert(self) -> str:
        return self._noise(
            "advert", self._link(9) if self._chance(0.3) else self._blurb()
        )

    def _notice(self) -> str:
        action = self._random.choice(
            ["", self._link(), f"<button>{self._phrase(2)}</button>"]
        )
        return self._noise("notice", self._blurb(25) + action)

    def _form(self) -> str:
        fields = (
            f"<label>{self._phrase(5)}</label><input><button>{self._phrase(2)}</button>"
        )
        return self._wrap("form", self._maybe(0.6, self._blurb) + fields, is_main=False)

    def _hidden(self) -> str:
        return self._wrap('div style="display:none"', self._blurb(), is_main=False)

    def _byline(self) -> str:
        return self._noise("byline", self._phrase(3) + self._several(0, 3, self._link))

    def _teaser(self) -> str:
        tag = "article" if self._naming == "tags" else "div"
        return self._wrap(tag, f"<h3>{self._link(8)}</h3><p>{self._prose(12)}</p>")

    def _related(self) -> str:
        content = (
            self._links(9) if self._chance(0.6) else self._several(2, 4, self._teaser)
        )
        return self._noise("related", self._maybe(0.7, self._caption) + content)

    def _sidebar(self) -> str:
        builders = [self._blurb, self._related, self._advert, self._form]
        builders += [partial(self._blurb, 50), partial(self._links, 6)]
        widgets = self._several(1, 3, lambda: self._random.choice(builders)())
        return self._noise("sidebar", self._maybe(0.6, self._caption) + widgets)

    def _comments(self) -> str:
        start_tag = self._random.choice([self._opening("comment")] * 3 + ["li"])
        author = self._random.choice(
            ["<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "<p>{}</p>", ""]
        )
        reply_link = self._maybe(0.4, self._link)
        avg_words = self._random.choice([8, 25, 70])

        def build_comment() -> str:
            byline = author.format(self._phrase(2))
            return self._wrap(
                start_tag, f"{byline}<p>{self._prose(avg_words)}</p>{reply_link}"
            )

        thread = self._several(1, 7, build_comment)
        thread = f"<ol>{thread}</ol>" if start_tag == "li" else thread
        content = (
            self._maybe(0.9, self._caption) + thread + self._maybe(0.3, self._form)
        )
        return self._noise("comments", content)

    def _header(self) -> str:
        brand = self._random.choice([self._link(), self._phrase(3)])
        brand = self._wrap(self._random.choice(["h1", "h1", "div", "p"]), brand)
        extras = (
            self._maybe(0.4, build) for build in (self._blurb, self._menu, self._form)
        )
        return self._noise("header", brand + "".join(extras))

    def _footer(self) -> str:
        return self._noise("footer", self._maybe(0.4, self._links) + self._blurb())

    def _paragraph(self) -> str:
        text = self._prose(self._paragraph_words)
        n_links = sum(self._chance(self._paragraph_links) for _ in text.split())
        paragraph = self._wrap(self._paragraph_tag, text + f" {self._link()}" * n_links)
        for _ in range(self._paragraph_wrappers):
            paragraph = self._wrap('div class="block"', paragraph)
        return paragraph

    def _inset(self) -> str:
        """Generate a non-paragraph article element, such as a subheading, list or table."""
        cells = self._several(2, 3, lambda: f"<td>{self._phrase(3)}</td>")
        return self._random.choice(
            [
                *[self._wrap(self._random.choice(["h2", "h3"]), self._phrase(7))] * 3,
                f"<ul>{self._several(2, 5, lambda: f'<li>{self._prose(7)}</li>')}</ul>",
                f"<ol>{self._several(2, 5, lambda: f'<li>{self._prose(20)}</li>')}</ol>",
                f"<blockquote>{self._blurb(25)}</blockquote>",
                f"<pre>{self._phrase(30)}</pre>",
                f"<figure><img><figcaption>{self._prose(8)}</figcaption></figure>",
                f"<table>{self._several(1, 3, lambda: f'<tr>{cells}</tr>')}</table>",
            ]
        )

    def _passage(self, max_paragraphs: int) -> str:
        boilerplate_builders = [self._related, self._form, self._hidden]
        if self._naming in ("tags", "classes"):
            boilerplate_builders += [self._advert] * 3 + [self._notice, self._sidebar]
        return self._several(
            1,
            max_paragraphs,
            lambda: self._paragraph()
            + self._maybe(0.2, self._inset)
            + self._maybe(0.1, self._random.choice(boilerplate_builders)),
        )

    def _body(self) -> str:
        layout_draw = self._random.random()
        if layout_draw < 0.15:
            start_tag = self._random.choice(["section", "div", 'div class="part"'])
            caption = partial(self._maybe, 0.6, self._caption)
            return self._several(
                1, 5, lambda: self._wrap(start_tag, caption() + self._passage(4))
            )
        if layout_draw < 0.2:
            return self._several(
                1, 5, lambda: self._prose(self._paragraph_words) + "<br><br>"
            )
        passage = self._passage(self._random.choice([1, 3, 8, 8, 30]))
        return (
            self._wrap(self._opening("body"), passage) if layout_draw < 0.5 else passage
        )

    def _main(self, headline: str) -> str:
        heading = self._wrap(self._random.choice(["h1"] * 5 + ["h2"]), headline)
        heading = "" if self._chance(0.22) else heading + self._maybe(0.3, self._byline)
        if heading and self._chance(0.2):
            heading = self._wrap(
                self._random.choice([self._opening("title"), "section"]), heading
            )
        outer_heading, inner_heading = (
            (heading, "") if self._chance(0.12) else ("", heading)
        )
        footer_builders = (
            self._byline,
            self._related,
            self._comments,
            self._comments,
            self._menu,
        )
        footer = "".join(self._maybe(0.25, build) for build in footer_builders)
        inner_footer, outer_footer = (footer, "") if self._chance(0.3) else ("", footer)
        article = inner_heading + self._body() + inner_footer
        if self._chance(0.85):
            article = self._wrap(self._opening("article"), article)
        return outer_heading + article + outer_footer

    def _grid(self, main_html: str) -> str:
        """Build a table layout whose other cells hold boilerplate with no wrapper element."""

        def build_cell() -> str:
            content = self._random.choice([self._blurb, self._links, self._sidebar])()
            return self._wrap("td", content, is_main=False) if self._chance(0.6) else ""

        rows = (
            build_cell(),
            f"{build_cell()}<td>{main_html}</td>{build_cell()}",
            build_cell(),
        )
        return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows if row)}</table>"

    def page(self) -> str:
        headline = self._phrase(11)
        if self._chance(0.06):
            heading = self._random.choice(["", f"<h1>{headline}</h1>"])
            content = self._random.choice(
                [heading + self._passage(5)] * 3 + [self._prose(10)]
            )
            content = (
                self._maybe(0.4, self._menu) + content + self._maybe(0.4, self._footer)
            )
            return self._wrap("body", content, is_main=True)

        main = "" if self._chance(0.04) else self._main(headline)
        if self._chance(0.4):
            main = self._wrap(
                self._opening("main"), self._maybe(0.2, self._menu) + main
            )
        columns = [
            self._maybe(0.2, self._sidebar),
            main,
            self._maybe(0.5, self._sidebar),
        ]
        if self._chance(0.1):
            main = self._grid(main)
        else:
            main = (
                self._wrap("div", "".join(columns))
                if self._chance(0.3)
                else "".join(columns)
            )
        top = [self._maybe(0.3, self._notice), self._maybe(0.8, self._header)]
        top += [build() for build in (self._menu, self._advert) if self._chance(0.55)]
        bottom = [
            self._maybe(0.2, build)
            for build in (self._comments, self._advert, self._form)
        ]
        bottom += [
            self._footer() if self._chance(0.9) else "",
            self._maybe(0.25, self._notice),
        ]
        body = "".join([*top, main, *bottom])
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 3])):
            body = self._wrap(
                "form" if self._chance(0.05) else self._opening("page"), body
            )
        titles = [headline, f"{headline} | {self._phrase(2)}", self._phrase(4), ""]
        title = self._random.choice(titles)
        return f"<html><head><title>{title}</title></head>{self._wrap('body', body, True)}</html>"


def generate_labeled_pages(count: int, seed: int = 0) -> list[str]:
    """Generate pages with main content labeled by `data-main`, deterministically for a `seed`."""
    rng = Random(seed)
    suffixes = [""] * 12 + [",", "."]
    vocabulary = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) + rng.choice(suffixes)
        for _ in range(2_000)
    ]
    return [_PageGenerator(rng, vocabulary).page() for _ in range(count)]
