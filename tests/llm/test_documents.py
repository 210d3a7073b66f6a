"""Each document operator against a plain statement of its result, on odd rows and empty tables."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from routepulse.llm.components import connected_components
from routepulse.llm.conversations import chat_texts
from routepulse.llm.language_id import fit_languages
from routepulse.llm.near_dedup import overlaps
from routepulse.llm.toxicity import VECTOR_ROWS, fit_toxicity, weighted_vectors, without_toxic_documents
from routepulse.llm.word_encoder import WordEncoder, default_tokenizer, load_tokenizer

ITEMS = [(1, "jumps over the lazy dog while seven wise owls watch from an old oak"), (2, "Seven wise owls!"), (3, None), (None, "one two"), (2, "seven wise owls")]


def collected(df):
    return {tuple(r) for r in df.collect()}


def test_members_of_many_overlapping_groups_need_few_links(spark):
    """Two crowds of 300 members, each member in all 20 groups of its crowd, and a group of two."""
    rows = [(crowd + i, (crowd + first,)) for crowd in (0, 1000) for i in range(20, 320) for first in range(20)]
    rows += [(2001, (2000,)), (2000, (2000,))]
    links = overlaps(spark.createDataFrame(rows, "id long, first struct<id: long>"))
    assert links.count() < 700
    expected = {(i, first[0] // 1000 * 1000) for i, first in rows} | {(first[0], first[0] // 1000 * 1000) for _, first in rows}
    assert collected(connected_components(links)) == expected


def test_toxicity_on_held_out_texts(spark):
    texts = [(i, f"plain words number {i * 7919 % 101} stand here" + " you utter grobnik" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 120").select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (1, None)], "a long, b int"))
    scored = table.select("toxic", (fit_toxicity(table, labels).score(F.col("text")) >= 0.5).cast("int").alias("found"))
    assert scored.where("toxic != found").isEmpty()
    assert without_toxic_documents(table, labels.limit(0)).count() == 200


def test_toxicity_of_rare_words_beside_a_long_common_rant(spark):
    """All words are made up; the rant alone has thousands of n-grams."""
    pick = random.Random(4)
    rant = " ".join("".join(pick.choices("bdfgklmnprstvzaeiou", k=8)) for _ in range(400))
    ends = ["", "", "", "", "", " " + rant, " " + rant, " " + rant, " " + rant, " qwyxh hjycq wxqhc"]
    rows = [(i, f"plain words number {i * 7919 % 101} stand here{ends[i % 10]}", int(i % 10 > 4)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 150").select("doc_id", "toxic"))
    found = table.where("doc_id >= 150").select("toxic", (model.score(F.col("text")) >= 0.5).cast("int").alias("found"))
    assert found.where("toxic != found").isEmpty()


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and with that", "de": "der und nicht über mit", "fr": "le des été avec que", "es": "el los año con que"}
    rows = [(i, " ".join(words[lang].split()[(i * k) % 5] for k in range(1, 12)), lang) for i in range(80) for lang in words]
    table = spark.createDataFrame([*rows, (None, "x", "en"), (99, None, None)], "doc_id long, text string, lang string")
    model = fit_languages(table.where("doc_id < 60 or doc_id is null"))
    found = table.where("doc_id >= 60").select("text", "lang", model.predict(F.col("text")).alias("found"))
    assert found.where("lang != found.lang").isEmpty()
    assert found.where("text is null").first().found == ("und", 0.0)
    assert fit_languages(table.limit(0)).languages == {}


def test_only_maximal_conversations_stay(spark):
    talks = {1: "ab", 2: "abcd", 3: "abcd", 4: "abx", 5: "a", 6: "b", 7: "abcde"}  # a letter stands for a turn
    turns = [(c, i, "user", t) for c, talk in talks.items() for i, t in enumerate(talk)]
    turns += [turns[0], (None, 0, "user", "lost"), (8, None, None, None), (9, 0, "user", "hi<|im_end|>")]
    found = {r.conv_id: r for r in chat_texts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {4, 6, 7, 8, 9}
    assert found[4].text.split("\n")[0] == "<|im_start|>user" and found[4].n_turns == 3
    assert found[9].text.count("<|im_end|>") == 1


def test_word_ids_equal_the_tokenizer_on_made_up_odd_texts():
    tokenizer, pick = load_tokenizer(default_tokenizer()), random.Random(5)
    alphabet = "aB'sStTlLrReEvVD.,<|>!= É9½ßΣς̸́\x01\x1c\x85—"
    texts = ["".join(pick.choices(alphabet, k=pick.randint(0, 40))) for _ in range(5000)]
    special = ["It'S <|ENDOFTEXT|> no end.", "one<|endoftext|>two, <|startoftext|>"]
    for batch in (texts, special, special[:1]):
        found = WordEncoder(default_tokenizer()).encode(pa.array(batch)).to_pylist()
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]


def test_few_text_vectors_are_held_at_once():
    """One large batch of texts gives small batches of vectors, with every text in order."""
    n = 2 * VECTOR_ROWS + 1
    texts = pa.RecordBatch.from_pydict({"text": [None, *["some words"] * (n - 1)], "toxic": pa.array([i % 2 for i in range(n)], pa.int32())})
    found = list(weighted_vectors(iter([texts]), np.arange(1 << 18), np.ones(1 << 18)))
    assert [b.num_rows for b in found] == [VECTOR_ROWS, VECTOR_ROWS, 1]
    assert [x for b in found for x in b["label"].to_pylist()] == [i % 2 for i in range(n)]
    sizes = [len(v["indices"]) for b in found for v in b["features"].to_pylist()]
    assert sizes[0] < sizes[1] and set(sizes[1:]) == {sizes[1]}
