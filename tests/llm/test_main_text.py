"""Test main-text extraction on handwritten pages outside the classifier's training set."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlens.llm import queries
from tenderlens.llm.labelled_pages import generate_labelled_pages
from tenderlens.llm.main_text import BlockClassifier, extract_main_text
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import corpus

FIRST_PARAGRAPH = "The council met on Monday and agreed, after a long debate, to repair the old bridge."
SECOND_PARAGRAPH = "Work is to begin in spring, and the river road will stay closed until it is finished."
BOILERPLATE_TEXT = (
    "This sentence is just as long as the others are, but it is no part of the article."
)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>Local news</a><li><a href=/c>Sport</a></ul>"
BODY = f"<h1>Bridge</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"

PAGES = {
    "semantic": f"""<head><title>{BOILERPLATE_TEXT}</title><style>p {{}}</style><body>
        <header><h1>Site</h1>{MENU}</header><main><article><header><h1>Bridge</h1></header>
        <p>{FIRST_PARAGRAPH}</p><aside>{BOILERPLATE_TEXT}</aside><script>write("</p>{BOILERPLATE_TEXT}")</script><p>{SECOND_PARAGRAPH}</p>
        <footer>{BOILERPLATE_TEXT}</footer><section id=comments><article>{BOILERPLATE_TEXT}</article></section>
        </article></main><form>{BOILERPLATE_TEXT}<input><button>Send</button></form><!-- {BOILERPLATE_TEXT} -->""",
    "classes": f"""<div class=cookieBanner>{BOILERPLATE_TEXT}</div><div id=top-menu>{MENU}</div>
        <div class="post tag-social">{BODY}<p class=ad>{BOILERPLATE_TEXT}</div>
        <div class=comment-list><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div><div hidden>{BOILERPLATE_TEXT}</div>""",
    "wrapped": f"<form><div class=with-sidebar>{BODY}<div class=sidebar>{BOILERPLATE_TEXT}</div></div></form>",
    "unmarked": f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>© The Paper</div>",
    "table": f"<table><tr><td class=nav>{BOILERPLATE_TEXT}<td>{BODY}<tr><td>{MENU}</table>",
    "unclosed": f"</div><nav><a href=/>Home</nav><article><b>{BODY}</span>",
    "stray inline end": f"<b><article><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</b><p>{SECOND_PARAGRAPH}</article><p>{BOILERPLATE_TEXT}",
    "teaser": f"<nav>{MENU}</nav><div>{BODY}</div><article><a href=/x>More news</a></article>",
    "teaser with a blurb": f"<main>{BODY}</main><div class=last-post><p>Read this too.</div>",
    "state in a class": f"""<article class="post comments-open">{BODY}</article>
        <section id=comments>{BOILERPLATE_TEXT * 8}</section>""",
    "title in a header": f"<main><header><h1>Bridge</h1></header><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</main>",
    "inline adverts": f"<article>{BODY}<ins class=adsbygoogle>{BOILERPLATE_TEXT}</ins><span class=ad>{BOILERPLATE_TEXT}",
    "notices": f"<article>{BODY}<div role=alert>{BOILERPLATE_TEXT}</div><div id=respond>{BOILERPLATE_TEXT}</div>",
    "microdata": f"<div itemprop=articleBody>{BODY}</div><div itemprop=comment>{BOILERPLATE_TEXT}</div>",
    "button in a line": f"<article>{BODY.replace('Monday', 'Monday<button>Share</button>')}",
}


@pytest.fixture(scope="module")
def classifier() -> BlockClassifier:
    return BlockClassifier.default()


def extract_main_texts(classifier: BlockClassifier, *pages: str) -> list[str]:
    return classifier.main_texts(pa.array(pages)).to_pylist()


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(classifier, layout):
    assert extract_main_texts(classifier, PAGES[layout]) == [
        f"Bridge\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


def test_keeps_body_when_only_title_has_article_class(classifier):
    page = f"{MENU}<h1 class=entry-title>Bridge</h1><div class=content><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert extract_main_texts(classifier, page) == [
        f"Bridge\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


def test_keeps_long_paragraphs_despite_boilerplate_like_id(classifier):
    long_paragraph = " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2)
    page = f"""<article>{BODY}<section id=related-work><h2>Related work</h2><p>{long_paragraph}<p>{long_paragraph}
        </section><div class=related>{MENU}</div></article>"""
    blocks = [
        "Bridge",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Related work",
        long_paragraph,
        long_paragraph,
    ]
    assert extract_main_texts(classifier, page) == ["\n\n".join(blocks)]


def test_decodes_entities_and_normalises_whitespace(classifier):
    page = """<article><h2> Fish&nbsp;&amp;\n chips </h2><p>un<em>broken</em><br>line &lt;p&gt;
        &#233;&#x1F600; see <a href=/x>this</a></p><p> </p><ul><li>Yes.<li>No.</ul></article>"""
    blocks = ["Fish & chips", "unbroken line <p> é😀 see this", "Yes.", "No."]
    assert extract_main_texts(classifier, page) == ["\n\n".join(blocks)]


def test_accuracy_on_held_out_pages(classifier):
    pages, texts = zip(*generate_labelled_pages(seed=1))
    assert np.mean(np.equal(extract_main_texts(classifier, *pages), texts)) >= 0.9


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< </ > /> <! <![ <!-- <? & &# p a li td svg nav = ' x".split())
    )
)
def test_malformed_markup_does_not_raise(classifier, parts):
    assert len(extract_main_texts(classifier, "".join(parts), " ".join(parts))) == 2


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = queries.read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, classifier):
    large_nested_page = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [(None, 0), ("", 0), (MENU, 0), (MENU, 0)]
    rows.append((large_nested_page, 20_000 * (len(FIRST_PARAGRAPH) + 2) - 2))
    pages = corpus.with_clashing_columns(
        make_df(spark, "html string, expected long", rows), ["text"]
    )
    extracted = extract_main_text(pages, classifier)
    corpus.assert_input_columns_preserved(extracted)
    assert extracted.filter("n_chars = expected").count() == len(rows)
    assert extract_main_text(pages.limit(0), classifier).isEmpty()


def test_classifier_learns_from_training_labels(spark):
    rows = [(f"{MENU}<p>{FIRST_PARAGRAPH}", "Home\n\nLocal news\n\nSport")] * 12 + [
        (None, None)
    ]
    labelled = make_df(spark, "html string, text string", rows)
    assert extract_main_texts(
        BlockClassifier.fit(labelled), f"<p>{SECOND_PARAGRAPH}{MENU}"
    ) == [rows[0][1]]
    assert extract_main_texts(BlockClassifier.fit(labelled.limit(0)), BODY) == [""]
