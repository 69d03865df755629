"""Generate synthetic HTML pages with labelled main content, to train an extractor without manual annotation.

Each page surrounds an article with random boilerplate. Sections are identified by semantic HTML tags, by
class names or not at all, so that the decision trees learn from structure as well as from names.
"""

from __future__ import annotations

import random
import string

from wayfold.llm.dom import CONTENT_WORDS, BOILERPLATE_WORDS, LABEL_ATTRIBUTE


def labelled_page(seed: int) -> str:
    """Generate a page deterministically from ``seed``, with its main content marked by ``LABEL_ATTRIBUTE``."""
    return _LayoutGenerator(seed).page()


class _LayoutGenerator(random.Random):
    def page(self) -> str:
        """Generate an article surrounded by boilerplate and nested in wrapper elements."""
        self.naming = self.choice(
            ["elements", "elements", "classes", "classes", "none", "none"]
        )
        self.paragraph_words = self.choice([4, 15, 40, 80, 200])
        main_column = (
            self.some(0.2, self.links)
            + self.article()
            + self.some(0.45, self.comments, self.related, self.form)
        )
        columns = [self.wrapped(main_column), self.some(0.6, self.sidebar)]
        self.shuffle(columns)
        top = self.some(0.6, self.notice, self.masthead, self.links, self.advert)
        bottom = self.some(0.25, self.advert, self.notice) + self.some(
            0.85, self.footer
        )
        return self.wrapped(top + self.wrapped("".join(columns)) + bottom)

    def article(self) -> str:
        """Generate a headline and text blocks, optionally interleaved with boilerplate."""
        has_rich_content = self.random() < 0.5
        has_boilerplate = self.random() < 0.5
        blocks = [self.paragraph()]
        for _ in range(self.choice([0, 1, 2, 4, 6, 12])):
            blocks.append(
                self.some(
                    0.15 * has_rich_content,
                    self.subheading,
                    self.items,
                    self.quotation,
                    self.table,
                )
            )
            blocks.append(
                self.some(0.12 * has_boilerplate, self.advert, self.links)
                + self.paragraph()
            )
        if self.random() < 0.15:
            blocks = [
                f"<section>{''.join(blocks[start : start + 4])}</section>"
                for start in range(0, len(blocks), 4)
            ]
        body = "".join(blocks)
        if self.random() < 0.15:
            body = body.replace("<p>", "<div>").replace("</p>", "</div>")
        elif self.random() < 0.08:
            body = body.replace("<p>", "").replace("</p>", "<br><br>")
        header = self.some(0.85, lambda: f"<h1>{self.words(1, 14)}</h1>")
        if self.naming != "none":
            header += self.some(
                0.3 * has_boilerplate, lambda: self.part("", self.words(2, 8))
            )
        if self.naming == "elements" and self.random() < 0.25:
            header = f"<header>{header}</header>"
        if self.random() < 0.35:
            body = self.part("", body, main=True)
        trailer = self.some(0.25 * has_boilerplate, self.links, self.related, self.form)
        if self.naming != "none":
            trailer += self.some(
                0.2 * has_boilerplate,
                self.comments,
                self.footer,
                self.notice,
                self.sidebar,
            )
        return self.part(
            self.choice(["article", "article", "main"]),
            header + body + trailer,
            main=True,
        )

    def paragraph(self) -> str:
        link = self.some(0.15, lambda: f" {self.link(1, 4)} {self.words(8, 20)}")
        return f"<p>{self.words(1, self.choice([3, *[self.paragraph_words] * 4]))}{link}</p>"

    def subheading(self) -> str:
        return f"<h2>{self.words(1, 8)}</h2>"

    def items(self) -> str:
        return f"<ul>{self.many(2, 5, lambda: f'<li>{self.words(1, 20)}</li>')}</ul>"

    def quotation(self) -> str:
        return f"<blockquote>{self.choice([self.paragraph(), self.words(4, 40)])}</blockquote>"

    def table(self) -> str:
        return f"<table>{self.many(1, 3, lambda: f'<tr><td>{self.words(1, 4)}<td>{self.words(1, 8)}')}</table>"

    def links(self) -> str:
        if self.random() < 0.4:
            return self.part(
                "nav", " | ".join(self.link(1, 2) for _ in range(self.randint(2, 7)))
            )
        return self.part("nav", self.link_list(1, 2))

    def masthead(self) -> str:
        tag = self.choice(["div", "div", "p", "h2", "h1"])
        site_name = f"<{tag}>{self.choice([self.link, self.words])(1, 3)}</{tag}>"
        return self.part(
            "header",
            site_name
            + self.some(
                0.4, lambda: f"<p>{self.words(3, 14)}</p>", self.links, self.form
            ),
        )

    def notice(self) -> str:
        text = self.words(5, 50) + self.some(0.5, lambda: self.link(1, 3))
        return self.part(
            "",
            self.choice([text, f"<p>{text}</p>"])
            + self.some(0.5, lambda: "<button>ok</button>"),
        )

    def advert(self) -> str:
        text = (
            self.link(2, 12)
            if self.naming == "none" or self.random() < 0.3
            else self.words(1, 30)
        )
        return self.part("", self.choice([text, f"<p>{text}</p>"]))

    def related(self) -> str:
        return self.part(
            "aside", self.some(0.7, self.subheading) + self.link_list(3, 10)
        )

    def sidebar(self) -> str:
        about = self.some(0.5, self.subheading) + self.many(
            0, 3, lambda: f"<p>{self.words(5, 50)}</p>"
        )
        return self.part(
            "aside",
            about
            + self.some(0.7, lambda: self.link_list(1, 8))
            + self.some(0.3, self.advert),
        )

    def form(self) -> str:
        fields = (
            self.some(0.5, self.subheading, self.paragraph)
            + f"<label>{self.words(1, 5)}</label><input>"
        )
        return f'<form {LABEL_ATTRIBUTE}="0">{fields}<button>ok</button></form>'

    def comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        max_words = self.choice([15, 50, 120])
        show_author = self.naming == "none" or self.random() < 0.7
        make_author = self.choice([self.link, self.words])

        def make_comment() -> str:
            text = self.many(1, 2, lambda: f"<p>{self.words(2, max_words)}</p>")
            return f"<{tag}>{f'<div>{make_author(1, 4)}</div>' * show_author}{text}</{tag}>"

        return self.part(
            "",
            self.some(0.6, self.subheading)
            + self.many(1, 6, make_comment)
            + self.some(0.3, self.form),
        )

    def footer(self) -> str:
        text = self.words(3, 40)
        return self.part(
            "footer", self.choice([text, f"<p>{text}</p>"]) + self.some(0.4, self.links)
        )

    def part(self, semantic_tag: str, inner_html: str, main: bool = False) -> str:
        """Render a labelled section in the page's naming style. Without a semantic tag, fall back to a class name."""
        tag = semantic_tag if semantic_tag and self.naming == "elements" else "div"
        has_class = (
            tag == "div" and self.naming != "none" and (not main or self.random() < 0.8)
        )
        class_name = (
            self.choice(CONTENT_WORDS if main else BOILERPLATE_WORDS)
            if has_class
            else ""
        )
        if has_class and not main and self.random() < 0.2:
            class_name = f"{self.choice(CONTENT_WORDS)}-{class_name}"
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{int(main)}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        """Nest the HTML in up to two wrapper elements, whose class names may be misleading."""
        for _ in range(self.choice([0, 0, 1, 1, 2])):
            class_name = (
                ""
                if self.naming == "none"
                else self.choice(["", "", "", "", "main", "content", "with-sidebar"])
            )
            tag = self.choices(["div", "td", "form"], [30, 2, 1])[0]
            inner_html = f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        return inner_html

    def link_list(self, min_words: int, max_words: int) -> str:
        return f"<ul>{self.many(1, 6, lambda: f'<li>{self.link(min_words, max_words)}</li>')}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.choices(range(2, 10), k=self.randint(min_words, max_words))
        return " ".join(
            string.ascii_lowercase[length : 2 * length] for length in lengths
        )

    def some(self, probability: float, *factories) -> str:
        """Call each factory independently with the given probability and concatenate the results."""
        return "".join(
            factory() for factory in factories if self.random() < probability
        )

    def many(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))
