"""Tests for lexicon matching and trained lexicons on held-out labels. The insults are synthetic."""

from __future__ import annotations

import zlib

import pytest

from countscape.llm import queries, toxicity
from countscape.llm.lexicon_training import LexiconSettings, fit_lexicon
from countscape.llm.toxicity import Lexicon
from tests.comparison import assert_rows_equal
from tests.llm import corpora

LEXICON = Lexicon({"idiot": 2.0, "trash": 1.0, "stupid+": 1.0, "shut up": 0.5})


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build a corpus with an insult in every fifth text. `friend` appears only next to an insult."""
    insults = ["zorble", "zorble friend", "blatherx", "blathery", "blatherz"]
    documents = [
        (
            i,
            f"{corpora.generate_text(i, 20)} {insults[i // 5 % 5] if i % 5 == 0 else 'blather'}",
        )
        for i in range(500)
    ]
    return documents, [(i, int(i % 5 == 0)) for i in range(500)]


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t and tr@$h$$$", ["idiot", "trash"]),
        ("id!ot", ["idiot"]),
        (
            "idi\N{CYRILLIC SMALL LETTER O}t TRAS\N{GREEK CAPITAL LETTER ETA}",
            ["idiot", "trash"],
        ),
        ("ｉｄｉ\N{ZERO WIDTH SPACE}ｏｔ", ["idiot"]),
        ("Shut,\n up, stupidest", ["shut up", "stupid+"]),
        ("idiotic antitrash, stupid", []),
        ("An idiot-proof trash can. Take out the trash!", []),
        ("trash in a trash can", ["trash"]),
        ("a trash can trash", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_exception_phrases(text, terms):
    assert LEXICON.score(text)[1] == terms


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("1o$er", ["loser"]),
        ("@1diot", ["idiot"]),
        ("idiot!loser!", ["idiot", "loser"]),
        ("dumba$$!", ["dumbass"]),
        ("foo1ish", ["fool+"]),
        ("get 1ost", ["get lost"]),
        ("ıdıot ʟᴏꜱᴇʀ", ["idiot", "loser"]),
        ("İDİOT", ["idiot"]),
        ("\N{COMBINING LONG STROKE OVERLAY}".join("idiot"), ["idiot"]),
        ("me@loser.example has 1ost $5", []),
    ],
)
def test_ambiguous_obfuscation_resolves_to_lexicon_term(text, terms):
    lexicon = Lexicon(
        dict.fromkeys(["dumbass", "fool+", "get lost", "idiot", "loser"], 1.0)
    )
    assert lexicon.score(text)[1] == terms
    assert Lexicon({}, exceptions=()).score(text) == (0, [])


def test_numbers_are_not_decoded_as_leetspeak():
    assert Lexicon({"sot": 1.0}).score("room 507") == (0, [])


def test_score_increases_with_weight_and_frequency_and_decreases_with_length():
    texts = [
        "",
        f"trash {corpora.generate_text(0, 3000)}",
        "trash",
        "idiot",
        "idiot idiot",
    ]
    scores = [LEXICON.score(text)[0] for text in texts]
    assert 0 == scores[0] < scores[1] < scores[2] < scores[3] < scores[4] < 1


def test_edge_case_rows_score_zero_and_only_toxic_rows_are_dropped(spark):
    edge_case_rows = corpora.make_edge_case_documents()
    toxic_rows = [
        (None, "idiot"),
        (907, f"{corpora.generate_text(1, 100_000)} idiot idiot idiot"),
    ]
    documents = corpora.frame(spark, [*edge_case_rows, *toxic_rows])
    scores = toxicity.score_toxicity(documents, LEXICON).filter("score = 0")
    assert_rows_equal(scores, [(doc_id, 0.0, []) for doc_id, _ in edge_case_rows])
    filtered = toxicity.drop_toxic(documents, LEXICON)
    assert filtered.columns == documents.columns
    assert_rows_equal(filtered.select("doc_id", "text"), edge_case_rows)
    assert toxicity.score_toxicity(documents.limit(0), LEXICON).collect() == []


@pytest.mark.parametrize("max_examples", [300, 100_000])
def test_training_learns_insults_and_stems_but_not_cooccurring_words(
    spark, max_examples
):
    documents, labels = make_labelled_corpus()
    labels += [(None, 1), (1, None), labels[0], (9999, 1), (901, 0)]
    lexicon = fit_lexicon(
        corpora.frame(spark, [*documents, (901, None)]),
        corpora.frame(spark, labels, "labels"),
        settings=LexiconSettings(max_examples=max_examples),
    )
    texts = ["zorble", "blatherq", "blather", "friend"]
    assert [lexicon.score(text)[0] >= 0.3 for text in texts] == [
        True,
        True,
        False,
        False,
    ]


def test_scores_are_zero_without_toxic_labels(spark, tmp_path):
    scores = queries.toxicity_scores(
        spark, corpora.write(tmp_path, documents=[(None, "idiot")])
    )
    assert_rows_equal(scores, [(None, False, 0.0, 0, "")])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    documents, labels = make_labelled_corpus()
    corrupted_labels = [
        (doc_id, 1 if zlib.crc32(b"%d" % doc_id) % 4 == 2 else label)
        for doc_id, label in labels
    ]
    original_dir, corrupted_dir = (
        corpora.write(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=label_rows
        )
        for label_rows in (labels, corrupted_labels)
    )
    expected = queries.toxicity_scores(spark, original_dir).collect()
    assert_rows_equal(queries.toxicity_scores(spark, corrupted_dir), expected)


def test_held_out_f1_score_exceeds_threshold(spark, medium_data):
    labels = dict(corpora.read(medium_data, "labels"))
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert len(rows) == len(corpora.read(medium_data))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    predicted_ids = {row.doc_id for row in held_out_rows if row.predicted}
    toxic_ids = {row.doc_id for row in held_out_rows if labels[row.doc_id]}
    assert (
        2 * len(predicted_ids & toxic_ids) / (len(predicted_ids) + len(toxic_ids))
        > 0.75
    )
