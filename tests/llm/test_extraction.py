import numpy as np
import pytest

from patronage.llm import block_labeller, extraction
from patronage.llm.page_blocks import parse_blocks
from patronage.llm.page_lessons import SyntheticPageGenerator
from tests.llm.corpora import sort_rows, generate_prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE = [
    generate_prose("title", 6),
    generate_prose(1, 70),
    generate_prose(2, 4),
    generate_prose(3, 120),
    generate_prose(4, 45),
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_prose(i, 1)}</a>' for i in range(6))
    + "</ul>"
)
# Page layouts not seen during training. The pages and their reader comments are synthetic.
LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}
        </article><section id="comments"><h2>2 comments</h2><article><p>{generate_prose(5, 60)}</article>
        <article><p>{generate_prose(6, 90)}</article></section></main><aside><p>{generate_prose(7, 50)}</aside>
        <footer><p>{generate_prose(8, 20)}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieNotice">{generate_prose(5, 25)}</div>
        <div class="top-menu">{MENU}</div><div class="zq"><div class="post-text">{BODY}
        <div class="ad_unit">{generate_prose(6, 15)}</div></div><div class="comment"><p>{generate_prose(7, 80)}</p>
        </div></div><form><p>{generate_prose(8, 12)}<input><button>Send</button></form>
        <div id="page-footer">{generate_prose(9, 14)}</div>""",
    "no names": f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>© {generate_prose(5, 7)}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Copyright {generate_prose(5, 5)}</table>",
    "misleading names": f"""<form><nav>{MENU}</nav><div class="content-sidebar-wrap"><article>{BODY}
        </article><aside><p>{generate_prose(5, 60)}</aside></div><footer>{generate_prose(6, 9)}</footer></form>""",
    "nothing else": BODY,
    "sections named like furniture": f"""<nav>{MENU}</nav><article><h1>{ARTICLE[0]}</h1>
        <p hidden>x<p>{ARTICLE[1]}<section id="search-strategy"><h2>{ARTICLE[2]}</h2>
        <p>{ARTICLE[3]}</section><section id="discussion"><p>{ARTICLE[4]}</section></article>
        <footer>{generate_prose(5, 9)}</footer>""",
    "comments under a foreign name": f"""<nav>{MENU}</nav><article>{BODY}</article>
        <div id="kommentare"><h2>Kommentare</h2><p>{generate_prose(5, 60)}<p>{generate_prose(6, 90)}</div>""",
    "anchors and furniture in sections": f"""<main><h1>{ARTICLE[0]}</h1><p>{ARTICLE[1]}
        <div id="related-work"><h2 id="Popular_culture">{ARTICLE[2]}</h2><p>{ARTICLE[3]}</div>
        <p>{ARTICLE[4]}<section id="cookie-banner"><p>{generate_prose(5, 20)}</section>
        <section id="comments"><h2>{generate_prose(6, 2)}</h2><p>{generate_prose(7, 70)}</section></main>""",
    "reviews": f"""<main><article>{BODY}</article><section class="user-reviews">
        <div><p>{generate_prose(5, 110)}</div><div><p>{generate_prose(6, 40)}</div></section></main>""",
    "custom elements": f"""<site-header>{generate_prose(5, 8)}</site-header><app-root>
        <app-nav>{MENU}</app-nav><story-page>{BODY}</story-page>
        <comment-list><p>{generate_prose(6, 70)}</comment-list></app-root>""",
}


@pytest.fixture(scope="module")
def labeller(spark):
    pages = [
        (i, None, f"<article><p>{generate_prose(-i, 100)}</article>")
        for i in range(1, 30)
    ]
    return extraction.train_labeller(
        table(spark, [*pages, (0, None, None)], schema=PAGES_SCHEMA)
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&amp;lt; &#233;&nbsp;f",
            ["a bc d e", "&lt; é f"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>x<!-- c -->y',
            ["xy"],
        ),
        ("<div>a<div>b</div>c</div></span></div>d", ["a", "b", "c", "d"]),
        (
            '<p>a<span hidden>x<span>y</span>z</span> b<ul style="display: none"><li>x</ul>',
            ["a b"],
        ),
        ("<head><meta><body>1 < 2<svg><text>x</text></svg><hr>b<p", ["1 < 2", "b"]),
        ("<p>a<br/>b<![bad]>c</p><![CDATA[x]]>", ["a bc"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (None, []),
        ("<article><h1>T</h1><p hidden>x<p>A<p>B<p>C</article>", ["T", "A", "B", "C"]),
        (
            "<ul><li hidden>x<ul><li>y</ul><div>z<li>a<li><p hidden>x<li>b</ul>",
            ["a", "b"],
        ),
        ("<table><tr hidden><td>x<table><tr><td>y</table><tr><td hidden>z<td>a", ["a"]),
        ("<dl><dt hidden>x<dd>a</dl><p>b<span hidden>x<p>c", ["a", "b", "c"]),
        ("<p>a<template><p>x</template><noscript><div>y</div></noscript> b", ["a b"]),
        (
            "<p>On <relative-time>May 1</relative-time>, <math><mi>x</mi></math>.",
            ["On May 1, x."],
        ),
        (
            "<cookie-banner>Accept</cookie-banner>A <search-term>b</search-term>",
            ["Accept", "A b"],
        ),
    ],
    ids=range(15),
)
def test_parse_blocks(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    page_generator = SyntheticPageGenerator([generate_prose(0, 200)], 0)
    pages, labels = zip(*(page_generator.lesson() for _ in range(3)))
    batch = block_labeller.Pages(pages), np.concatenate(labels)
    shapes = {name: v.shape for name, v in block_labeller.initial_weights(rng).items()}
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    for name, (rows, gradient) in block_labeller.loss_and_gradients(weights, *batch)[
        1
    ].items():
        perturbation = rng.normal(0, 1e-6, shapes[name])
        loss_plus, loss_minus = (
            block_labeller.loss_and_gradients(
                weights | {name: weights[name] + step}, *batch
            )[0]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation[rows]).sum(), rel=1e-4
        )


def test_labeller_accuracy_on_held_out_layouts(labeller):
    page_generator = SyntheticPageGenerator(
        [generate_prose("held out", 3000, "zu qua ver li on")], seed=99
    )
    pages, labels = zip(*(page_generator.lesson() for _ in range(300)))
    assert (
        block_labeller.label(labeller, pages) == np.concatenate(labels)
    ).mean() > 0.98


def test_extracts_article_from_every_layout(spark, labeller):
    pages = table(
        spark, [(1, name, html) for name, html in LAYOUTS.items()], schema=PAGES_SCHEMA
    )
    actual = {
        row.url: row.text
        for row in extraction.extract_main_text(pages, labeller).collect()
    }
    assert actual == dict.fromkeys(LAYOUTS, "\n\n".join(ARTICLE))


def test_edge_case_pages(spark, labeller):
    paragraphs = [generate_prose(i, 1 + i % 60) for i in range(3000)]
    rows = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{MENU}</nav><footer>© Site</footer>", ""),
        (3, "u", "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], 8, PAGES_SCHEMA)
    )
    actual_df = extraction.extract_main_text(pages, labeller).select(
        "page_id", "url", "text"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (*row[:2], row[3]) for row in rows
    )


def test_empty_input(spark):
    pages = table(spark, [], schema=PAGES_SCHEMA)
    config = extraction.TrainingConfig(made_up_pages=8)
    labeller = extraction.train_labeller(pages, config)
    assert extraction.extract_main_text(pages, labeller).collect() == []


def test_batched_network_matches_per_page_reference_lstm():
    rng = np.random.default_rng(1)
    page_generator = SyntheticPageGenerator([generate_prose(0, 200)], 1)
    pages = [page_generator.lesson()[0] for _ in range(4)]
    shapes = {name: v.shape for name, v in block_labeller.initial_weights(rng).items()}
    weights = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}

    def run_lstm(weight_matrix, inputs):
        hidden = cell = np.zeros(weight_matrix.shape[1] // 4)
        for block in inputs:
            *gates, candidate = np.split(np.append(block, hidden) @ weight_matrix, 4)
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(np.negative(gates)))
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            yield (hidden := output_gate * np.tanh(cell))

    def compute_reference_scores(page):
        encoded = block_labeller.Pages([page])
        path_embeddings = np.split(
            weights["paths"][encoded.path_slots], encoded.path_counts.cumsum()
        )
        word_embeddings = np.split(
            weights["words"][encoded.word_slots], encoded.word_counts.cumsum()
        )
        inputs = [
            np.r_[p.sum(0), w.mean(0), s]
            for s, p, w in zip(encoded.shapes, path_embeddings, word_embeddings)
        ]
        backward_states = reversed(list(run_lstm(weights["backwards"], inputs[::-1])))
        features = zip(run_lstm(weights["forwards"], inputs), backward_states, inputs)
        return [np.concatenate(parts) @ weights["output"] for parts in features]

    scores = np.concatenate(list(map(compute_reference_scores, pages)))
    for threshold in np.quantile(scores, [0.2, 0.5, 0.8]) + 1e-6:
        # The last input is always 1, so its weight is a bias that shifts all scores equally.
        shifted_weights = weights | {
            "output": np.r_[weights["output"][:-1], weights["output"][-1] - threshold]
        }
        assert (
            block_labeller.label(shifted_weights, pages) == (scores > threshold)
        ).all()
