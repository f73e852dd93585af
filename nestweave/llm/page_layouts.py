"""Synthetic labelled pages for bootstrapping an extraction model without hand-labelled data.

Placeholder text is inserted into common web page layouts, so the main text of each page is known
exactly. The same regions appear with semantic tags, descriptive class names and opaque class
names, so that a model learns from DOM structure as well as from names.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from nestweave.frames import create_small_dataframe
from nestweave.llm.dom_features import MAIN_REGION, REGION_KEYWORDS

_SEMANTIC_TAGS = {
    MAIN_REGION: "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
}


def generate_synthetic_pages(
    spark: SparkSession, count: int = 800, seed: int = 42
) -> DataFrame:
    """Generate pages and their main text as ``(html, text)``, deterministically for each seed."""
    rng = Random(seed)
    pages = [_PageBuilder(rng).compose() for _ in range(count)]
    return create_small_dataframe(spark, pages, "html STRING, text STRING")


class _PageBuilder:
    """Builds one page and records its article lines in the order they are generated."""

    def __init__(self, rng: Random):
        self._random, self._lines = rng, []
        self._style = self._pick("tags tags names names opaque opaque bare table")
        self._is_marked = self._style in ("tags", "names")

    def compose(self) -> tuple[str, str]:
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        before = self._some(self._sidebar, self._menu, self._advert, chance=0.2)
        middle = self._article() + self._some(
            self._comments, self._sidebar, self._form, chance=0.4
        )
        after = self._some(self._sidebar, self._advert, chance=0.35)
        bottom = self._some(self._advert, self._form, self._notice, chance=0.2)
        bottom += self._some(self._footer, chance=0.9)
        if self._style == "table":
            top = top * self._chance(0.5)
            bottom = bottom * self._chance(0.5)
            rows = [[top], [before, middle, after], [bottom]]
            cells = [
                "".join(f"<td>{cell or self._loose_text()}" for cell in row)
                for row in rows
            ]
            page = f"<table><tr>{'<tr>'.join(cells)}</table>"
        else:
            body = self._wrapped(before + self._wrapped(middle) + after)
            page = self._wrapped(top + body + bottom)
        if self._chance(0.04):
            page = f"<form>{page}</form>"
        css_class = self._random.choice(
            ["", "", "", "single-post", "has-sidebar", "menu-closed"]
        )
        head = f"<head><title>{self._words(2, 8)}</title></head>"
        return f'<html>{head}<body class="{css_class}">{page}</body></html>', "\n".join(
            self._lines
        )

    def _article(self) -> str:
        if self._is_marked and self._chance(0.03):
            return ""
        title_tag = self._random.choice(["h1"] * 5 + ["h2", "h2", "div", ""])
        title = (
            title_tag
            and f"<{title_tag}>{self._line(self._phrase(1, 12))}</{title_tag}>"
        )
        title += self._some(self._byline, chance=0.2)
        if title_tag and self._chance(0.2):
            title = self._region("header", title)
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br>"]
        )
        n_sections = self._random.choice([1] * 6 + [2, 4])
        n_blocks = self._random.choice([1, 1, 2, 3, 5, 8, 12, 40]) // n_sections + (
            n_sections > 1
        )
        parts = [
            "".join(self._block(paragraph_template) for _ in range(n_blocks))
            for _ in range(n_sections)
        ]
        if n_sections > 1:
            wrapper = self._random.choice(
                ["<section>{}</section>", self._region(MAIN_REGION, "{}")]
            )
            parts = [
                wrapper.format(part) + self._some(self._advert, chance=0.3)
                for part in parts
            ]
        body = "".join(parts)
        if self._chance(0.35):
            body = self._region(
                self._random.choice([MAIN_REGION, MAIN_REGION, "inner"]), body
            )
        html = (
            title
            + body
            + self._some(self._sharing, self._comments, self._footer, chance=0.12)
        )
        omit_wrapper = self._chance(0.7 if self._style == "table" else 0.12)
        return html if omit_wrapper else self._region(MAIN_REGION, html)

    def _block(self, paragraph_template: str) -> str:
        """Generate an article paragraph, sometimes preceded by a list, table or other element."""
        prefix = ""
        item_range = range(self._random.randint(2, 5))
        match self._random.randrange(36):
            case 0 | 1 | 2:
                prefix = "<{0}>{1}</{0}>".format(
                    self._pick("h2 h3"), self._line(self._phrase(1, 8))
                )
            case 3 | 4:
                items = "".join(
                    f"<li>{self._line(self._phrase(1, 25))}</li>" for _ in item_range
                )
                prefix = "<{0}>{1}</{0}>".format(self._pick("ul ol"), items)
            case 5:
                quote = self._pick(
                    "<blockquote>{}</blockquote> <blockquote><p>{}</blockquote>"
                )
                prefix = quote.format(self._line(self._prose()))
            case 6:
                prefix = f"<pre><code>{self._line(self._phrase(3, 30))}</code></pre>"
            case 7:
                cell_tags = ["th", *("td" for _ in item_range)]
                rows = (
                    "".join(
                        f"<{cell_tag}>{self._line(self._phrase(1, 6))}"
                        for _ in item_range
                    )
                    for cell_tag in cell_tags
                )
                prefix = f"<table><tr>{'<tr>'.join(rows)}</table>"
            case 8:
                caption = self._line(self._phrase(3, 14))
                prefix = (
                    f"<figure><img src=x><figcaption>{caption}</figcaption></figure>"
                )
            case 9 | 10 if self._is_marked:
                boilerplate_builders = [
                    self._advert,
                    self._sidebar,
                    self._form,
                    self._notice,
                ]
                prefix = self._random.choice(boilerplate_builders)()
            case 9:
                prefix = self._random.choice([self._sharing, self._form])()
            case 11:
                max_words = self._random.randint(1, 6)
                count = self._random.randint(5, 60)
                verse_lines = [
                    self._line(self._phrase(1, max_words)) for _ in range(count)
                ]
                prefix = "".join(map(paragraph_template.format, verse_lines))
        words = self._line(
            self._phrase(1, 6) if self._chance(0.2) else self._prose()
        ).split()
        if self._chance(0.3):
            start = self._random.randrange(len(words))
            tag = self._pick("a a b em")
            words[start : start + 3] = [
                f"<{tag}>{' '.join(words[start : start + 3])}</{tag}>"
            ]
        return prefix + paragraph_template.format(" ".join(words))

    def _header(self) -> str:
        template = self._pick(
            "<h1><a>{}</a></h1> <a>{}</a> <div>{}</div> <h1>{}</h1> <h2>{}</h2>"
        )
        tagline = f"<p>{self._phrase(3, 14)}</p>" * self._chance(0.5)
        widgets = self._some(self._menu, self._form, chance=0.4)
        return self._region(
            "header", template.format(self._words(1, 3)) + tagline + widgets
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(1, 2))

    def _sidebar(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.7)
        template = self._random.choice(
            [
                "<div><h4><a>{}</a></h4><p>{}</p></div>",
                "<article><a>{}</a><p>{}</article>",
            ]
        )
        teasers = "".join(
            template.format(self._words(3, 8), self._prose(2)) for _ in range(3)
        )
        about = f"<p>{self._prose()}</p>"
        body = self._random.choice(
            [self._links(2, 9), self._links(1, 3) + about, teasers, about]
        )
        return self._region("sidebar", heading + body)

    def _advert(self) -> str:
        template = self._pick("{} {} <p>{}</p> <a>{}</a>")
        return self._region("advert", template.format(self._prose(2)))

    def _notice(self) -> str:
        button = self._pick("<button>{}</button> <a>{}</a> {}").format(
            self._words(1, 2)
        )
        return self._region(
            "notice", self._pick("<p>{}</p> {}").format(self._prose(3)) + button
        )

    def _form(self) -> str:
        intro = f"<p>{self._prose(2)}</p>" * self._chance(0.5)
        fields = f"<label>{self._words(1, 6)}</label><input><button>{self._words(1, 2)}</button>"
        if self._chance(0.5):
            return f"<form>{intro}{fields}</form>"
        return self._region("form", f"{intro}<form>{fields}</form>")

    def _byline(self) -> str:
        return self._region("extras", f"{self._words(1, 2)} <a>{self._words(2, 3)}</a>")

    def _sharing(self) -> str:
        return self._region("extras", self._links(1, 1))

    def _comments(self) -> str:
        author = self._pick(
            "<b>{0}</b> <div><a>{0}</a></div> <h4>{0}</h4> <p><b>{0}</b></p> <img>"
        )
        wrapped_body = self._region(MAIN_REGION, "<p>{1}")
        body = self._random.choice(["<p>{1}</p>", "<p>{1}</p>", " {1}", wrapped_body])
        tag = self._pick(
            "div div li article" if self._style == "tags" else "div div li"
        )
        template = self._region(
            self._pick("comments comments item"), author + body, tag
        )
        count = self._random.choice([1, 2, 3, 4, 6, 20])
        thread = "".join(
            template.format(self._words(1, 3), self._prose()) for _ in range(count)
        )
        heading = "<{0}>{1}</{0}>".format(self._pick("h2 h3"), self._words(1, 3))
        heading *= self._chance(0.7)
        return self._region(
            "comments", heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def _footer(self) -> str:
        notice = self._pick("<p>{}</p> {}").format(
            "&copy; " * self._chance(0.7) + self._prose(2)
        )
        return self._region("footer", self._links(1, 3) * self._chance(0.5) + notice)

    def _loose_text(self) -> str:
        """Generate unwrapped text and links for a non-article cell in a legacy table layout."""
        link = f"<a href=x>{self._words(1, 3)}</a>"
        count = self._random.randint(1, 4)
        return "<br>".join(self._random.choices([self._prose(2), link], k=count))

    def _links(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(2, 7)
        links = [
            f"<a href=x>{self._words(min_words, max_words)}</a>" for _ in range(count)
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _region(self, region: str, inner_html: str, tag: str = "") -> str:
        """Wrap ``inner_html`` in an element for ``region``, using the page's markup style."""
        css_class = self._pick(REGION_KEYWORDS.get(region, region))
        if self._style == "tags" and not tag and region in _SEMANTIC_TAGS:
            tag = _SEMANTIC_TAGS[region]
            css_class = css_class * (region == "comments" or self._chance(0.3))
        elif not self._is_marked or self._chance(0.05):
            css_class = f"c{self._random.randrange(1000)}" * (
                self._style not in ("bare", "table")
            )
        elif not tag and region != MAIN_REGION and "<" not in inner_html:
            tag = self._pick("div div p span")
        tag = tag or "div"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.5):
            return inner_html
        if self._style == "tags" and self._chance(0.3):
            return f"<main>{inner_html}</main>"
        return self._region(
            self._pick("container wrapper row content with-sidebar"), inner_html
        )

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _line(self, text: str) -> str:
        self._lines.append(text)
        return text

    def _prose(self, max_sentences: int = 7) -> str:
        sentences = [
            self._words(3, 22) for _ in range(self._random.randint(1, max_sentences))
        ]
        return ". ".join(sentences) + "." * self._chance(0.85)

    def _phrase(self, fewest: int, most: int) -> str:
        return self._words(fewest, most) + "." * self._chance(0.4)

    def _words(self, fewest: int, most: int) -> str:
        count = self._random.randint(fewest, most)
        letters = "".join(self._random.choices(string.ascii_lowercase, k=count + 4))
        return " ".join(letters[start : start + 5] for start in range(count))

    def _pick(self, options: str) -> str:
        return self._random.choice(options.split())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
