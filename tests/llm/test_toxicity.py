"""Tests for matching obfuscated terms, allowlisted phrases and lexicon quality on held-out labels."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from arpent.llm.frames import sample_labelled_documents
from arpent.llm.queries import toxicity_scores
from arpent.llm.tables import read_table
from arpent.llm.toxicity import (
    ALLOWED_PHRASES,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    normalize_texts,
    learn_lexicon,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text

BLOCKLIST_ENTRIES = ["idiot*", "loser", "trash", "shut up", "ass"]


# The insults and their obfuscated variants are synthetic test data.
@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You IDIOT!", {"idiot*": 1}),
        ("idiotic idiots", {"idiot*": 2}),
        ("1d10t, l0$3r and 1oser", {"idiot*": 1, "loser": 2}),
        ("іdіоt ｌｏｓｅｒ", {"idiot*": 1, "loser": 1}),
        ("lo\u200bser l\u0336o\u0336ser loser$$$", {"loser": 3}),
        ("Shut,\nup", {"shut up": 1}),
        ("a closer class in room 455", {}),
        ("the trash can is for trash", {"trash": 1}),
        ("take out the trash", {}),
        ("", {}),
        (None, {}),
    ],
)
def test_matches_blocklist_entries(text, hits):
    [normalized] = normalize_texts(pa.array([text], pa.string()))
    rates = LexiconMatcher(BLOCKLIST_ENTRIES, ALLOWED_PHRASES).rates(normalized)
    assert {BLOCKLIST_ENTRIES[index]: rate for index, rate in rates.items()} == hits


def test_hits_are_normalized_by_document_length(spark):
    lexicon = Lexicon({"loser": 3.0, "idiot*": 2.0}, bias=-4.0)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "loser idiot"),
        (2, f"{generate_text(2, 99_998)} loser idiot"),
    ]
    docs = documents(spark, rows).withColumn("score", lit("mine"))
    scores = dict(docs.select("doc_id", lexicon.score("text")).collect())
    logits = {doc_id: math.log(score / (1 - score)) for doc_id, score in scores.items()}
    assert logits == pytest.approx(dict.fromkeys(scores, -4.0) | {1: 1.0, 2: -3.995})
    assert to_sorted_tuples(drop_toxic(docs, lexicon)) == to_sorted_tuples(
        (*r, "mine") for r in rows if r[0] != 1
    )


def test_learns_toxic_stems_but_not_cooccurring_words(spark):
    def make_insult(n: int) -> str:
        return f"grok{'aeiou'[n % 5]} grok{'uoiea'[n % 3]}"

    toxic_rows = [(n, f"{generate_text(n, 50)} {make_insult(n)}") for n in range(20)]
    duplicate_rows = [(n, f"bystander {make_insult(0)}") for n in range(20, 30)]
    clean_rows = [(n, generate_text(n, 50)) for n in range(100, 300)]
    label_rows = [
        (n, int(n < 100)) for n, _ in toxic_rows + duplicate_rows + clean_rows
    ]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9003, 0),
        (9003, 1),
        (9005, 1),
        (77, 1),
        label_rows[0],
    ]
    labels = spark.createDataFrame(
        label_rows + edge_case_labels, "doc_id bigint, label int"
    )
    docs = documents(
        spark, toxic_rows + duplicate_rows + clean_rows + EDGE_CASE_ROWS
    ).withColumn("label", lit(1))
    lexicon = learn_lexicon(docs, labels)
    unseen_docs = documents(
        spark,
        [(1, "GR0KX grokz"), (2, "bystander bystander"), (3, generate_text(3, 50))],
    )
    assert to_sorted_tuples(drop_toxic(unseen_docs, lexicon).select("doc_id")) == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("own_words", [0, 2])
def test_learns_toxic_terms_despite_heavily_duplicated_long_text(spark, own_words):
    # The toxic term and the duplicated text are synthetic test data.
    long_text = " ".join(f"zz{word}" for word in generate_text(1, 4000).split())
    duplicate_rows = [
        (n, f"{long_text} {generate_text(n, own_words)}") for n in range(1000, 1400)
    ]
    toxic_rows = [(n, f"{generate_text(n, 400)} {'grok ' * 12}") for n in range(20)]
    clean_rows = [(n, generate_text(n, 400)) for n in range(100, 880)]
    label_rows = [(n, 1) for n, _ in duplicate_rows + toxic_rows] + [
        (n, 0) for n, _ in clean_rows
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, label int")
    assert (
        "grok"
        in learn_lexicon(
            documents(spark, duplicate_rows + toxic_rows + clean_rows), labels
        ).weights
    )


def test_sample_deduplicates_texts_using_majority_label(spark):
    rows = [(n, "copied", int(n > 0)) for n in range(50)]
    rows += [(50, "disputed", 0), (51, "disputed", 1), (52, "one", 0), (53, "other", 1)]
    docs = documents(spark, rows, "label int")
    sample = sample_labelled_documents(
        docs, docs.select("doc_id", "label"), 3, distinct_texts=True
    )
    assert to_sorted_tuples(sample) == [
        (0, "copied", 1),
        (52, "one", 0),
        (53, "other", 1),
    ]


def test_drops_no_rows_without_training_labels(spark):
    empty_labels = spark.createDataFrame([], "doc_id bigint, label int")
    lexicon = learn_lexicon(documents(spark, []), empty_labels)
    assert drop_toxic(documents(spark, EDGE_CASE_ROWS), lexicon).count() == len(
        EDGE_CASE_ROWS
    )
    assert drop_toxic(documents(spark, []), lexicon).count() == 0


def test_predicts_held_out_labels(spark, data_dir):
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.85
