"""Page layouts and texts that occur outside tidy tables."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from retcast.llm import packing, page_text

BODY = "".join(f"<p>Paragraph {i} tells, in a whole sentence, what happened next on that day.</p>" for i in range(6))
WANT = "\n\n".join(f"Paragraph {i} tells, in a whole sentence, what happened next on that day." for i in range(6))
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav>'
COMMENTS = '<div class="comments"><p>First! Nice one.</p><p>I do not agree.</p></div>'

# Made-up pages whose frame is named like something that is not main text.
LAYOUTS = {
    "body named for a missing sidebar": f'<body class="single no-sidebar">{MENU}<article><h1>Head line</h1>{BODY}</article>{COMMENTS}',
    "body named for its header": f'<body class="post-template has-header">{MENU}<article><h1>Head line</h1>{BODY}</article>',
    "main named for comments": f'<body>{MENU}<main class="no-sidebar comments-open"><h1>Head line</h1>{BODY}</main>',
    "form around the page": f'<body><form id="form1">{MENU}<div class="content"><h1>Head line</h1>{BODY}</div></form>',
    "headline in the article's header": f"<body>{MENU}<article><header><h1>Head line</h1></header>{BODY}</article>{COMMENTS}",
    "attribute of the same name": f'<body><div data-main="x">{MENU}<article><h1>Head line</h1>{BODY}</article></div>',
}


@pytest.fixture(scope="module")
def trees(spark):
    return page_text.fit_element_trees(spark)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_frame_names_do_not_hide_the_article(trees, layout):
    assert page_text.main_texts([f"<html>{LAYOUTS[layout]}</body></html>"], trees) == ["Head line\n\n" + WANT]


def test_long_white_space_is_tokenised(spark):
    text = "a" + " " * 1_000_000 + "b"
    rows = packing.pack_documents(spark.createDataFrame([(1, text), (2, "b")], "doc_id long, text string")).collect()
    ids = b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == 1)
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = vocabulary.encode(text, add_special_tokens=False).ids + [0]
    assert ids == b"".join(i.to_bytes(4, "little") for i in expected)


def test_near_duplicate_stage_keeps_different_texts_without_clear_ids(spark):
    # Invented sentences; two rows share an id, two have none, and one text occurs twice.
    texts = ["the quick red fox runs over seven green hills", "nobody saw how this old clock fell from its tower",
             "rain came late and filled every barrel behind our barn", "she sold four boats before winter reached that harbour"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (5, texts[0])]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = [r["text"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept) == sorted(texts)
