"""Generate a small synthetic dataset of labelled pages, for users without their own training data.

Pages follow common layouts and use placeholder words, since the classifier only uses length, link
and markup features. Components may have semantic tags, descriptive class names or neither, and many
pages have deliberately misleading markup.
"""

import random
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reqsift.llm.frames import map_batches
from reqsift.llm.html_blocks import flatten

# Placeholder words for main text and boilerplate, respectively.
STORY, OTHER = "story", "other"

# Each page component's semantic tag, followed by possible class names (descriptive or generic).
PARTS = {
    "header": "header header site-header masthead top",
    "menu": "nav nav menu breadcrumbs links",
    "sidebar": "aside sidebar side widget-area secondary",
    "widget": "section widget box module",
    "footer": "footer footer copyright legal bottom",
    "notice": "div cookie-notice consent alert notice banner paywall",
    "advert": "div ad advert sponsored promo",
    "share": "div share social post-tools",
    "related": "aside related recommended related-posts more",
    "signup": "div newsletter subscribe signup",
    "comments": "section comments comments-area replies discussion",
    "comment": "article comment reply item",
    "teaser": "article teaser post card",
    "main": "main main content primary",
    "article": "article post entry story text",
    "head": "header entry-header article-header headline",
    "body": "div entry-content article-body text",
    "section": "section section chapter",
    "update": "article update live-post",
}
# Class names that suggest boilerplate but are used on elements around or inside the article.
MISLEADING_WRAPPERS = (
    "content-sidebar-wrap menu-pusher widget widget legal ad-page".split()
)
MISLEADING_PARTS = "widget-container legal-text discussion search side-note".split()
# Sampling weights for article body layouts.
BODY_SHAPES = dict(
    plain=8, wrapped=6, sections=4, chunks=2, updates=3, breaks=0.5, bare=0.5
)


class _PageGenerator:
    """Generates one synthetic HTML page from a seed."""

    def __init__(self, seed: str):
        self.draw = random.Random(seed)
        self.tagging, self.naming = self.pick(0, 0, 0.6, 1), self.pick(0, 0, 0.7, 1)
        self.has_opaque_names = self.chance(0.4)
        self.length, self.rank = self.pick(12, 20, 35, 60, 110), self.pick(
            1, 1, 1, 1, 2, 2, 3
        )
        prefix = self.pick(*[""] * 40, "3 thoughts on ", "review ", "review ")
        self.headline, self.site = prefix + self.words(STORY, 1, 14), self.words(
            OTHER, 1, 4
        )
        # Sampling probabilities for boilerplate and non-paragraph article content.
        self.clutter, self.variety = self.pick(0.1, 0.25, 0.5), self.pick(0, 0.2, 0.4)

    def pick(self, *options):
        return self.draw.choice(options)

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self.draw.randint(min_count, max_count))
        )

    def some_of(self, *builders: Callable[[], str], weight: float = 1) -> str:
        return "".join(
            builder() for builder in builders if self.chance(weight * self.clutter)
        )

    def words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self.draw.random())
        )

    def link(self, max_words: int = 4, word: str = OTHER) -> str:
        return f"<a href=/>{self.words(word, 1 + max_words // 4, max_words)}</a>"

    def prose(self, word: str, length: int) -> str:
        links = (
            f" {self.link(4, word)}"
            for _ in range(self.pick(0, 0, 0, 0, 1, 1, length // 12))
        )
        return self.words(word, max(2, length // 3), 2 * length) + "".join(links)

    def part(
        self, kind: str, content: str, is_marked: bool = False, name: str = ""
    ) -> str:
        """Wrap content in an element. Set ``is_marked`` if only markup identifies it as boilerplate."""
        tag, *class_names = PARTS[kind].split()
        rng = random.Random(f"{kind} {self.headline} {self.site} {self.length}")
        tag = tag if rng.random() < self.tagging else "div"
        if is_marked or rng.random() < self.naming:
            name = name or rng.choice(class_names[:-1] if is_marked else class_names)
        elif self.has_opaque_names:
            name = name or f"x{list(PARTS).index(kind)}"
        return f"<{tag} class='{name}'>{content}</{tag}>"

    def heading(self, text: str, rank: int = 0) -> str:
        rank = rank or self.pick(2, 3, 3, 4)
        return f"<h{rank}>{text}</h{rank}>"

    def label(self) -> str:
        return self.heading(self.words(OTHER, 1, 4))

    def chatter(self) -> str:
        return f"<p>{self.prose(OTHER, self.pick(6, 12, 20, 40))}</p>"

    def link_list(self, max_words: int = 3) -> str:
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 2, 4)}</ul>"
        )

    def link_row(self) -> str:
        sep = self.pick(" ", " | ")
        return self.pick("", "", f"{OTHER}: ") + self.several(
            lambda: self.link(3) + sep, 2, 5
        )

    def menu(self) -> str:
        return self.part(
            "menu", self.pick(self.link_list, self.link_list, self.link_row)()
        )

    def form(self) -> str:
        content = self.some_of(self.label, self.chatter, weight=2)
        return f"<form>{content}<label>{self.words(OTHER, 1, 5)}</label><input><button></form>"

    def header(self) -> str:
        name = self.pick(self.site, f"<a href=/>{self.site}</a>")
        name = self.pick(
            self.heading(name, 1), self.heading(name, 1), f"<div>{name}</div>", name
        )
        tagline = self.pick("", "", f"<p>{self.words(OTHER, 3, 20)}</p>")
        if self.chance(0.4):
            return self.part("header", name + tagline + self.menu())
        return self.part("header", name + tagline) + self.pick("", "", self.menu())

    def footer(self) -> str:
        line = (
            self.pick("© ", "© ", "")
            + self.words(OTHER, 1, 22)
            + self.pick("", self.link())
        )
        extras = self.some_of(
            lambda: self.label() + self.link_list(), self.chatter, self.menu
        )
        return self.part("footer", extras + self.pick(line, f"<p>{line}</p>"))

    def notice(self, is_marked: bool = False) -> str:
        if not is_marked and self.chance(0.15):
            long_notice = (
                self.label() + self.several(self.chatter, 1, 8) + "<button></button>"
            )
            return self.part("notice", long_notice, is_marked=True)
        text = self.pick(self.chatter(), self.prose(OTHER, 15))
        text += self.pick("", "<button></button>", self.link())
        return self.part("notice", text, is_marked)

    def advert(self) -> str:
        if self.chance(0.35):
            label = self.pick("", "<div>Advertisement</div>")
            return self.part(
                "advert", label + self.pick(self.link(12), f"<p>{self.link(12)}</p>")
            )
        text = self.pick(
            self.chatter(), self.words(OTHER, 1, 60), self.label() + self.chatter()
        )
        return self.part("advert", text, is_marked=True)

    def share(self) -> str:
        return self.pick(
            self.part("share", self.link_row()), f"<p>{self.link_row()}</p>"
        )

    def related(self) -> str:
        links = self.pick("", self.label(), self.label()) + self.link_list(10)
        return self.pick(links, *[self.part("related", links)] * 3)

    def signup(self) -> str:
        form = self.form()
        form_with_intro = self.label() + self.chatter() + self.form()
        return self.pick(form, self.part("signup", form_with_intro))

    def aside(self) -> str:
        max_count = self.pick(1, 3, 12)
        return f"<aside>{self.pick('', self.label())}{self.several(self.chatter, 1, max_count)}</aside>"

    def blurb(self) -> str:
        """Generate a text widget unrelated to the article, such as a site description."""
        text = self.several(self.chatter, 1, self.pick(2, 10))
        return self.part(
            "widget", self.pick("", self.heading(OTHER, self.rank + 1)) + text
        )

    def teasers(self, is_marked: bool = False) -> str:
        rank = self.pick(self.rank + 1, self.rank + 2)

        def build_teaser() -> str:
            return self.part(
                "teaser", self.heading(self.link(9), rank) + self.chatter()
            )

        content = self.pick("", self.label()) + self.several(build_teaser, 2, 4)
        return self.part("related", content, is_marked)

    def sidebar(self) -> str:
        def build_widget() -> str:
            content = self.pick(
                lambda: self.link_list(8), self.chatter, self.link_list, self.form
            )()
            return self.pick(
                self.part("widget", self.label() + content), self.label() + content
            )

        if self.chance(0.1):
            widgets = (
                self.label() + builder() for builder in (self.chatter, self.link_list)
            )
            return "".join(
                self.part("widget", content, name="widget") for content in widgets
            )
        return self.part("sidebar", self.several(build_widget, 1, 3))

    def comments(self, is_inside: bool = False) -> str:
        """Generate user comments. Inside the article, a class or heading must identify them."""
        author = self.pick(
            self.link(2), OTHER, f"{self.link(2)} {OTHER} {OTHER} {OTHER}"
        )
        tag = self.pick("div", "div", "div", "p", "h3", "h4", "h5")
        layout = self.pick("box", "box", "item", "plain")
        reply_link = self.pick("", "", self.link(1))

        def build_comment() -> str:
            text = (
                f"<{tag}>{author}</{tag}>{self.several(self.chatter, 1, 2)}{reply_link}"
            )
            if layout == "box":
                return self.part("comment", self.pick(text, text, self.chatter()))
            return f"<li>{text}</li>" if layout == "item" else self.chatter()

        has_standard_title = self.chance(0.6)
        is_marked = self.chance(0.5)
        title = "3 comments"
        if not has_standard_title:
            title = self.pick("", f"{OTHER} readers", self.words(OTHER, 1, 5))
        thread = self.several(
            build_comment, 1, self.pick(2, 3, 5, 40 if layout == "plain" else 12)
        )
        is_prominent = self.chance(0.3)
        content = self.heading(title, self.rank * is_prominent)
        content += f"<ol>{thread}</ol>" if layout == "item" else thread
        if has_standard_title and self.chance(0.25):
            return content
        content += self.some_of(self.form)
        if (is_inside or is_prominent) and (is_marked or not has_standard_title):
            return self.part("comments", content, is_marked=True)
        return self.part("comments", content)

    def paragraph(self) -> str:
        return f"<p>{self.prose(STORY, self.pick(3, *[self.length] * 7))}</p>"

    def subheading(self) -> str:
        text = self.pick(
            *[self.words(STORY, 1, 9)] * 6, f"{STORY} discussion", self.link(8, STORY)
        )
        return self.heading(text, self.rank + self.pick(1, 1, 1, 2))

    def insert(self) -> str:
        """Generate article content other than a regular paragraph, such as a list or table."""
        max_words = self.pick(3, 8, 25)
        text = self.words(STORY, 2, 20)

        def build_items(tag: str) -> str:
            items = [
                self.words(STORY, 1, max_words) for _ in range(self.draw.randint(2, 4))
            ]
            items.insert(self.pick(0, 1, 2), self.pick("", "", self.link(4, STORY)))
            prefix = self.pick("", "", "", f"{self.link(2, STORY)} " * (max_words > 3))
            return "".join(
                f"<{tag}>{prefix * bool(item)}{item}</{tag}>" for item in items
            )

        return self.pick(
            self.subheading() + self.paragraph(),
            self.subheading() + self.paragraph(),
            self.heading(self.link(8, STORY), self.rank + 1) + self.paragraph(),
            f"{self.pick('', self.subheading())}<ul>{build_items('li')}</ul>",
            f"<div><table><tr>{build_items('th')}</tr><tr>{build_items('td')}</tr></table></div>",
            self.pick(
                f"<table><tr>{build_items('td')}</tr></table>",
                f"<dl>{build_items('dd')}</dl>",
            ),
            f"<blockquote>{self.pick(text, self.paragraph())}</blockquote>",
            self.pick(
                f"<pre>{text}</pre>", f"<div><button></button><pre>{text}</pre></div>"
            ),
            self.pick(
                f"<figure><figcaption>{text}</figcaption></figure>",
                f"<div>{text}</div>",
            ),
            f"<div>{self.pick('', self.subheading())}{self.paragraph()}</div>",
            f"<p>{self.link(8, STORY)}</p>{self.paragraph()}",
            f"<p>{self.words(STORY, 1, 4)} {self.link(12, STORY)}</p>",
            f"<p>{self.words(STORY, 1, 4)}</p>",
        )

    def interruption(self) -> str:
        builders = (
            self.advert,
            self.advert,
            self.aside,
            self.related,
            self.signup,
            self.share,
        )
        return self.some_of(
            self.pick(*builders, lambda: self.notice(is_marked=True)), weight=0.5
        )

    def passage(self, max_extra_blocks: int) -> str:
        def build_block() -> str:
            content = self.insert() if self.chance(self.variety) else self.paragraph()
            return self.interruption() + content

        return self.paragraph() + self.several(
            build_block, max_extra_blocks // 4, max_extra_blocks
        )

    def body(self) -> str:
        (layout,) = self.draw.choices(list(BODY_SHAPES), list(BODY_SHAPES.values()))
        name = self.pick("", "", self.pick(*MISLEADING_PARTS, "paywall"))

        def build_section() -> str:
            section_class = self.pick("", "", self.pick(*MISLEADING_PARTS))
            short_text = f"<p>{self.words(STORY, 2, 12)} {self.pick('', self.link(3, STORY))}</p>"
            text = self.pick(short_text, *[self.passage(2)] * 4)
            return self.part("section", self.subheading() + text, name=section_class)

        def build_chunk() -> str:
            return (
                self.part("body", self.passage(chunk_size), name=name)
                + self.interruption()
            )

        def build_update() -> str:
            return self.part(
                "update", update_header + self.several(self.paragraph, 1, 2)
            )

        chunk_size = self.pick(0, 3)
        plain_heading = self.heading(f"{STORY} {STORY}", self.rank + 1)
        linked_heading = self.heading(self.link(6, STORY), self.rank + 1)
        update_header = self.pick(
            f"<time>{STORY}</time>", plain_heading, linked_heading, ""
        )
        builders = {
            "plain": lambda: self.passage(self.pick(2, 4, 6, 10)),
            "wrapped": lambda: self.part(
                "body", self.passage(self.pick(4, 8)), name=name
            ),
            "sections": lambda: self.pick(build_section(), self.passage(2))
            + self.several(build_section, 1, 3),
            "chunks": lambda: self.several(build_chunk, 2, 5),
            "updates": lambda: self.pick("", self.paragraph())
            + self.several(build_update, 2, 6),
            "breaks": lambda: self.several(
                lambda: f"{self.prose(STORY, 60)}<br><br>", 2, 5
            ),
            "bare": lambda: self.several(
                lambda: f"<div>{self.prose(STORY, 50)}</div>", 2, 5
            ),
        }
        body = builders[layout]()
        return (
            self.part("body", body) if layout != "plain" and self.chance(0.2) else body
        )

    def head(self) -> str:
        title = self.pick(*[self.headline] * 5, f"<a href=/>{self.headline}</a>")
        byline = f"{self.words(STORY, 2, 8)} {self.pick('', self.link(2, STORY))}"
        intro = self.pick(
            "", "", "", f"<p>{byline}</p>", f"<div>{byline}</div>", self.paragraph()
        )
        head = (
            self.heading(title, self.rank)
            + intro
            + self.some_of(self.share, weight=0.3)
        )
        return self.pick(
            head, head, self.part("head", head, name=self.pick(*[""] * 5, "banner"))
        )

    def tail(self) -> str:
        footer = f"<footer>{self.pick(self.link_row(), self.chatter())}</footer>"
        build_related = self.pick(self.related, lambda: self.teasers(is_marked=True))
        builders = self.share, build_related, self.advert, self.signup, lambda: footer
        return self.some_of(
            *builders, lambda: self.comments(is_inside=True), weight=0.5
        )

    def misleading_name(self) -> str:
        return self.pick(*[""] * 108, *MISLEADING_WRAPPERS * 3, "tone-comment")

    def story(self) -> str:
        """Generate the main column: the article and its surrounding boilerplate."""
        head = self.pick(*[self.head()] * 12, "")
        name = self.misleading_name()
        if self.chance(0.05):
            title = self.heading(self.headline, self.rank)
            parts = (
                title,
                self.passage(2),
                self.subheading(),
                self.passage(2),
                self.insert(),
            )
            return self.part(
                "main", "".join(self.part("body", p, name="widget") for p in parts)
            )
        if self.chance(0.12):
            return self.part("main", head + self.body() + self.tail(), name=name)
        article = self.part("article", head + self.body() + self.tail(), name=name)
        before = self.some_of(self.menu, self.advert, self.notice, weight=0.5)
        after = self.some_of(
            self.share, self.teasers, self.signup, self.blurb, weight=0.6
        )
        column = before + article + after + self.some_of(self.comments, weight=1.5)
        return self.pick(column, self.part("main", column), self.part("main", column))

    def wrapped(self, html: str) -> str:
        misleading = f"<div class={self.pick(*MISLEADING_WRAPPERS)}>{html}</div>"
        return self.pick(
            html, html, f"<div>{html}</div>", f"<div>{html}</div>", misleading
        )

    def full_page(self) -> str:
        left = self.some_of(self.sidebar, weight=0.5)
        right = self.some_of(self.sidebar, weight=1.7)
        layout = self.pick(*["columns"] * 14, *["table", "hero"] * 2, *["flat"] * 3)
        if layout == "table":
            cells = self.link_list() + left, self.head() + self.body(), right
            content = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr></table>"
        elif layout == "flat":
            copyright_line = self.pick("", *[f"<p>© {self.prose(OTHER, 6)}</p>"] * 2)
            content = (
                self.link_list()
                + self.head()
                + self.passage(6)
                + self.tail()
                + copyright_line
            )
        elif layout == "hero":
            content = self.head() + self.wrapped(
                self.part("article", self.passage(8)) + right
            )
        else:
            content = self.wrapped(left + self.story() + right)
        header = self.pick(self.header, self.header, self.menu, str)()
        header = self.some_of(self.notice) + header + self.some_of(self.advert)
        page = (
            header
            + content
            + self.pick(*[self.footer] * 5, str)()
            + self.some_of(self.notice)
        )
        edge_cases = (
            f"<form><input>{page}</form>",
            f"<form>{page}</form>",
            page.replace("</nav>", "", 1),
        )
        return self.pick(*[self.wrapped(page)] * 17, *edge_cases)

    def slight_page(self) -> str:
        """Generate a page with little or no main text, identifiable only from its markup."""
        max_words = self.pick(2, 6, 40, 2_000)

        def build_line() -> str:
            return (
                f"<p>{self.pick(*[''] * 9, '© ')}{self.words(STORY, 1, max_words)}</p>"
            )

        article = self.pick("", *[self.heading(self.headline, 1)] * 4) + self.several(
            build_line, 0, 6
        )
        if self.chance(0.15):
            return self.pick(article.replace("© ", ""), self.words(STORY, 1, 200))
        self.tagging = self.naming = 1
        tag = self.pick("article", "article", "article", "main")
        before = self.some_of(
            self.header, self.menu, self.advert, self.notice, weight=1.8
        )
        after = self.some_of(self.comments, self.aside, self.sidebar)
        after += self.pick("", self.footer())
        return (
            f"{before}<{tag}>{self.pick('', article, article, article)}</{tag}>{after}"
        )

    def page(self) -> str:
        title = self.pick(
            "", self.site, self.headline, f"{self.headline} | {self.site}"
        )
        return (
            f"<title>{title}</title>"
            + self.pick(*[self.full_page] * 4, self.slight_page)()
        )


def generate_example_page(page_id: int, seed: int = 0) -> tuple[str, str]:
    """Return the HTML and ground-truth main text of one synthetic page."""
    html = _PageGenerator(f"{seed} {page_id}").page()
    return html, "\n\n".join(
        block.text for block in flatten(html).blocks if STORY in block.text
    )


def generate_example_pages(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``html`` (article plus boilerplate) and its expected ``main_text``."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pages = [
                generate_example_page(page_id, seed)
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch([*zip(*pages, strict=True)], ["html", "main_text"])

    return map_batches(
        spark.range(count), generate_batches, "html string, main_text string"
    )
