"""Build training examples for the block classifier without manual labelling.

Pages whose markup identifies the article are labelled from that markup. Their paragraphs are also
inserted into random layouts, with and without semantic names, so that the classifier also learns
from length, links and neighbouring blocks and generalises to sites without semantic markup.
"""

import random
from html import escape

from patronage.llm.page_blocks import (
    BOILERPLATE_CUES,
    PART_NAMES,
    PART_TAGS,
    Block,
    BlockParser,
)

TrainingExample = tuple[list[Block], list[bool]]

_NEUTRAL_NAMES = (
    "wrapper container row col inner page box block grid layout item body".split()
)
_RARE_PARAGRAPH_TEMPLATES = ["<div>{}</div>", "<div><p>{}</p></div>", "{}"]
_SECTION_WRAPPERS = [
    ("<section>", "</section>"),
    ('<div class="section">', "</div>"),
    ("<div>", "</div>"),
]
# Common phrases in the boilerplate around articles.
_BOILERPLATE_PHRASES = {
    "menu": [
        "Home",
        "News",
        "About us",
        "Contact",
        "Log in",
        "Next page",
        "Skip to content",
    ],
    "footer": ["© All rights reserved.", "Privacy policy", "Terms of use", "Copyright"],
    "sidebar": ["Related articles", "Most read", "You may also like", "Read more"],
    "notice": [
        "We use cookies to improve your experience.",
        "Accept",
        "Please enable JavaScript.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "share": ["Share this", "Print", "Tags:"],
    "form": ["Search", "Subscribe to our newsletter", "Your email address", "Submit"],
    "comments": ["Comments", "Reply", "Leave a comment", "says:", "wrote:"],
}


def self_labelled(blocks: list[Block]) -> TrainingExample | None:
    """Label a page's blocks from its markup, or return None if it identifies no main content."""
    content_tag = (
        "article" if any("article" in block.path for block in blocks) else "main"
    )

    def is_main_content(block: Block) -> bool:
        boilerplate_cues = block.path & BOILERPLATE_CUES
        if block.tag == "h1":
            boilerplate_cues -= {"header", ".header"}
        return (
            content_tag in block.path
            and not boilerplate_cues
            and block.link_share < 0.8
        )

    labels = list(map(is_main_content, blocks))
    return (blocks, labels) if any(labels) else None


class SyntheticPageGenerator:
    """Generates pages from sample paragraphs, labelling each block as article or boilerplate."""

    def __init__(self, paragraphs: list[str], seed: int):
        self._random = random.Random(seed)
        fallback_text = " ".join(
            phrase for phrases in _BOILERPLATE_PHRASES.values() for phrase in phrases
        )
        self._words = " ".join(paragraphs).split() or fallback_text.lower().split()

    def lesson(self) -> TrainingExample:
        """Generate one labelled page, with semantic markup on all, some or none of its parts."""
        self._marked_share = self._random.choice([0, 0.3, 0.6, 1, 1])
        self._tag_share = self._random.choice([0, 0.5, 1])
        self._article_tags = self._element("article", self._chance(self._marked_share))
        before = self._some(
            "notice", "header", "menu", "form", "advert", "sidebar", "advert"
        )
        after = self._some("share", "advert", "comments", "form", "sidebar")
        trailing = self._some("menu", "footer", "footer", "notice")
        split_index = self._random.randint(0, len(before))
        middle = self._wrapped(
            [*before[split_index:], *self._article(), *after], around_article=True
        )
        page = [
            ("<html><body>", False),
            *self._wrapped([*before[:split_index], *middle, *trailing]),
        ]

        parser, labels = BlockParser(), []
        for html, is_main_content in page[self._chance(0.1) :]:
            parser.feed(html)
            parser.end_block()
            labels += [is_main_content] * (len(parser.blocks) - len(labels))
        return parser.blocks, labels

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return escape(
            " ".join(self._words[(start + i) % len(self._words)] for i in range(count))
        )

    def _some(self, *parts: str) -> list[tuple[str, bool]]:
        def should_mark(part: str) -> bool:
            return self._chance(self._marked_share * (0.6 if part == "comments" else 1))

        return [
            (self._furniture(p, should_mark(p)), False)
            for p in parts
            if self._chance(0.45)
        ]

    def _wrapped(
        self, fragments: list, around_article: bool = False
    ) -> list[tuple[str, bool]]:
        if self._chance(0.4):
            return fragments
        tag = "main" if around_article and self._chance(self._tag_share / 2) else "div"
        class_name = self._random.choice([*_NEUTRAL_NAMES, "content", "main"])
        if self._chance(0.05):
            tag, class_name = self._random.choice(
                [("form", ""), (tag, f"{class_name} with-sidebar")]
            )
        return [
            (f'<{tag} class="{class_name}">', False),
            *fragments,
            (f"</{tag}>", False),
        ]

    def _element(self, part: str, marked: bool) -> tuple[str, str]:
        """Generate the start and end tags for a part of the page."""
        choose = self._random.choice
        random_name = "".join(self._random.choices("bcdfgkmpqvwxz", k=4))
        tag = choose(["div", "div", "div", "section", "td"])
        class_name = choose(["", random_name, choose(_NEUTRAL_NAMES)])
        use_semantic_tag = (
            marked and part in PART_TAGS and self._chance(self._tag_share)
        )
        if use_semantic_tag or part == "form":
            tag = choose([PART_TAGS[part][0], *PART_TAGS[part]])
        if marked and (not use_semantic_tag or self._chance(0.3)):
            class_name += " " + choose(PART_NAMES[part].split())
        if tag == "td":
            return f'<table><tr><td class="{class_name}">', "</td></tr></table>"
        return f'<{tag} class="{class_name}">', f"</{tag}>"

    def _article(self) -> list[tuple[str, bool]]:
        start, end = self._article_tags
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 7 + _RARE_PARAGRAPH_TEMPLATES
        )
        extra_templates = [
            *(
                f"<{tag}>{{}}</{tag}>"
                for tag in ("h2", "h3", "h4", "pre", "blockquote")
            ),
            "<ul><li>{}</li><li>{}</li><li>{}</li></ul>",
            "<ol><li>{}</li><li>{}</li></ol>",
            "<dl><dt>{}</dt><dd>{}</dd></dl>",
            "<figure><figcaption>{}</figcaption></figure>",
            "<section><h2>{}</h2><p>{} {}</p></section>",
            "<table><tbody><tr><th>{}</th><td>{}</td><td>{}</td></tr></tbody></table>",
        ]
        title_template = self._random.choice(["<h1>{}</h1>"] * 5 + ["<h2>{}</h2>", ""])
        if start.startswith("<article") and self._chance(0.3):
            title_template = "<header><h1>{}</h1></header>"
        fragments = [(start, False), (title_template.format(self._text(1, 14)), True)]
        if title_template.startswith("<h1") and self._chance(0.1):
            fragments.reverse()
        if has_body := self._chance(0.3):
            body_start, body_end = self._element(
                "article", self._chance(self._marked_share)
            )
            fragments = [*fragments, (body_start, False)]
            end = body_end + end
        is_verse = self._chance(0.08 * self._marked_share)
        for index in range(round((90 if is_verse else 25) ** self._random.random())):
            text = self._text(1, 20) if self._chance(0.2) else self._text(15, 150)
            if is_verse and self._chance(0.9):
                text = self._text(1, 5)
            while not is_verse and self._chance(0.25):
                text += f' <a href="/">{self._text(1, 4)}</a> {self._text(1, 30)}'
            fragments.append((paragraph_template.format(text), True))
            if self._chance(0.15):
                short_texts = (self._text(1, 20) for _ in range(3))
                fragments.append(
                    (self._random.choice(extra_templates).format(*short_texts), True)
                )
            if index and self._chance(0.06 * self._marked_share):
                boilerplate_part = self._random.choice(
                    ["advert", "sidebar", "share", "form", "notice"]
                )
                fragments.append(
                    (self._furniture(boilerplate_part, marked=True), False)
                )
            elif index and has_body and self._chance(0.1):
                banner = f'<div><a href="/">{self._text(3, 15)}</a></div>'
                fragments.append((body_end + banner + body_start, False))
        section_tags = self._random.choice(_SECTION_WRAPPERS)
        for _ in range(self._random.randint(1, 4) if self._chance(0.2) else 0):
            texts = (self._text(10, 150) for _ in range(self._random.randint(1, 4)))
            content = f"<h2>{self._text(1, 6)}</h2>" + "".join(
                map("<p>{}</p>".format, texts)
            )
            fragments.append((content.join(section_tags), True))
        for part in ("share", "menu", "footer", "comments"):
            if self._chance(0.12 * self._marked_share):
                fragments.append((self._furniture(part, marked=True), False))
        return [*fragments, (end, False)]

    def _furniture(self, part: str, marked: bool) -> str:
        choose = self._random.choice

        def make_phrase() -> str:
            use_common_phrase = part in _BOILERPLATE_PHRASES and self._chance(0.4)
            return (
                choose(_BOILERPLATE_PHRASES[part])
                if use_common_phrase
                else self._text(1, 3)
            )

        def make_block(text: str) -> str:
            return choose(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} "]).format(
                text
            )

        def make_links(max_words: int) -> str:
            texts = [
                f"{make_phrase()} {self._text(1, max_words)}"
                for _ in range(self._random.randint(1, 7))
            ]
            anchors = [
                f'<a href="/">{choose([text, make_phrase()])}</a>' for text in texts
            ]
            list_html = (
                "<ul>" + "".join(f"<li>{anchor}</li>" for anchor in anchors) + "</ul>"
            )
            return list_html if self._chance(0.6) else make_block(" | ".join(anchors))

        def make_entries(template: str, max_entries: int) -> str:
            titles = (
                f"{self._text(1, 2)} {make_phrase()}"
                for _ in range(self._random.randint(1, max_entries))
            )
            return "".join(
                template.format(title, self._text(8, 100)) for title in titles
            )

        heading = choose(["", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]).format(
            make_phrase()
        )
        text_block = make_block(f"{make_phrase()} {self._text(2, 40)}")
        comment_template = choose(
            [
                "<div><b>{}</b><p>{}</p></div>",
                '<div><a href="/">{}</a><div class="text">{}</div></div>',
                "<article><h4>{}</h4><p>{}</p></article>",
                "<ul><li><p>{} {}</p></li></ul>",
                "<p><b>{}</b> {}</p>",
                "<div><p>{} {}</p></div>",
                '<div><p>{} {}</p><a href="/">Reply</a></div>',
                '<div class="content"><p>{} {}</p></div>',
            ]
        )
        if part in ("menu", "share"):
            content = make_links(2)
        elif part == "header":
            content = choose(["<h1>{}</h1>", "<div>{}</div>"]).format(make_phrase())
            content += choose(["", make_links(2), make_block(self._text(3, 12))])
        elif part == "sidebar":
            teasers = make_entries(
                '<article><h3><a href="/">{}</a></h3><p>{}</p></article>', 4
            )
            blurb = make_block(self._text(10, 70))
            content = heading + choose(
                [make_links(8), make_links(8) + text_block, blurb, teasers]
            )
        elif part == "form":
            content = f"{choose(['', text_block])}<label>{make_phrase()}</label><button>{make_phrase()}</button>"
        elif part == "comments":
            # Only a class name or the article's end tag distinguishes bare comments from article text.
            if (
                marked or self._article_tags[1] in ("</article>", "</main>")
            ) and self._chance(0.6):
                comment_template = choose(["<p>{1}</p>", "<div><p>{1}</p></div>"])
            content = heading + make_entries(comment_template, 7)
        else:
            content = text_block + choose(
                ["", "", make_links(2), f"<button>{make_phrase()}</button>"]
            )
        return content.join(self._element(part, marked))
