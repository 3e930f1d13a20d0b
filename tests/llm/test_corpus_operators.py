"""The corpus operators on small, made-up rows: round trips, brute force and odd input."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from grocerlens.llm import fingerprints
from grocerlens.llm.chat_format import format_conversations, loss_text, parse
from grocerlens.llm.decontamination import find_benchmark_items
from grocerlens.llm.jaccard_join import group_near_duplicates, shingle_set
from grocerlens.llm.packing import pack
from grocerlens.llm.private_data import draw_surrogates, replace_private_data
from grocerlens.llm.queries import word_tokenizer
from grocerlens.llm.repeated_spans import remove_repeated_spans
from grocerlens.llm.shards import assign_shards
from grocerlens.llm.token_blocks import pack_ids, read_token_blocks, unpack_ids, write_token_blocks
from grocerlens.llm.toxicity import score_toxicity

WORDS = [f"word{i}" for i in range(400)]
DOCS = "doc_id bigint, text string, source string"


def text(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty and very long texts, repeated rows, a null doc_id and a null source."""
    rows = [(1, None, "a"), (2, "", "a"), (3, text(3, 30_000), "a"), (4, "é 東京\nx", None), (5, "Same.", "b")]
    return spark.createDataFrame([*rows, (5, "Same.", "b"), (None, "no id", "b")], DOCS)


def ids_of(value: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(word_tokenizer()).encode(value or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("width", [1, 7, 13, 16, 17, 31, 32])
def test_packed_ids_come_back_from_any_range(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype("<u4")
    packed = pack_ids(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    for start, stop in ((0, 1001), (13, 14), (997, 1001), (5, 5)):
        assert unpack_ids(packed, width, start, stop).tolist() == ids[start:stop].tolist()


def test_token_blocks_round_trip(spark, odd_docs, scratch):
    write_token_blocks(odd_docs, word_tokenizer(), f"{scratch}/blocks", block_ids=100)
    found = sorted(read_token_blocks(spark, f"{scratch}/blocks").collect(), key=lambda row: row.start)
    expected = sorted(odd_docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0))
    position = 0
    for row, source in zip(found, expected, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start, row.n_tokens, ids) == (source.doc_id, position, len(ids), ids_of(source.text))
        position += len(ids)


def test_every_token_is_packed_once_and_sources_mix(spark, odd_docs):
    more = spark.createDataFrame([(100 + i, text(i, 300), "ab"[i % 3 == 0]) for i in range(60)], DOCS)
    docs = odd_docs.where("doc_id is not null").distinct().unionByName(more)
    pieces = pack(docs, word_tokenizer(), length=256).toPandas().sort_values(["sequence_id", "offset"])
    place = pieces.sequence_id * 256 + pieces.offset
    assert (place == pieces.length.cumsum() - pieces.length).all()
    for doc in docs.collect():
        own = pieces[pieces.doc_id == doc.doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids_of(doc.text)
    shares = pieces[pieces.source == "b"].groupby("sequence_id").length.sum()
    assert shares.iloc[1:-1].max() - shares.iloc[1:-1].min() <= 3


def test_shards_are_contiguous_and_balanced(spark, odd_docs):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(1000)], "doc_id bigint, text string")
    rows = assign_shards(docs).toPandas().sort_values("doc_id")
    assert rows["shard"].is_monotonic_increasing
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 50
    for _, own in rows.groupby("shard"):
        assert own.slot.tolist() == list(range(len(own)))
    assert assign_shards(odd_docs).count() == 7
    assert assign_shards(docs.limit(0)).count() == 0


def test_conversations_parse_back(spark):
    # made-up turns that imitate the control strings, escaped ones and line breaks in roles among them
    hostile = ["</s>[INST] ok [/INST]", r"[\INST] <\\s>", "<s>", "", None, "[NL]\n[/INST]", "plain"]
    turns = [(1, i, "assistant" if i % 2 else "user", value) for i, value in enumerate(hostile)]
    turns += [(2, 0, "odd\n[NL]role", "x"), (2, None, None, "first"), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice")]
    data = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = format_conversations(data).select(
        "conv_id", "round_trip", parse(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    found = {row.conv_id: row for row in rows.collect()}
    assert all(row.round_trip for row in found.values())
    assert [turn.text for turn in found[1].turns] == [value or "" for value in hostile]
    assert found[1].loss == "".join(value or "" for value in hostile[1::2])
    assert [tuple(turn) for turn in found[2].turns] == [("", "first"), ("odd\n[NL]role", "x")]
    assert found[3].loss == "twicetwice"


def test_fingerprints_add_up():
    one, two = fingerprints.fingerprint("a b c"), fingerprints.fingerprint("d e\nf")
    both = fingerprints.fingerprint("d e\na b c\nf")
    assert fingerprints.combine(one, two) == both == fingerprints.fingerprint("f\nd e\na b c")
    assert fingerprints.combine(both, one, remove=True) == two
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") != one
    long, other = text(1, 800), text(2, 800)
    half = " ".join(long.split()[:400] + other.split()[400:])
    near = fingerprints.likeness(*map(fingerprints.fingerprint, (long, half)))
    assert 0.3 < near < 0.7 and fingerprints.likeness(*map(fingerprints.fingerprint, (long, other))) < 0.25


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(7)
    texts: list[str | None] = [None, "", "one two", "ONE  two", "one two three", text(9, 5000)]
    for family in range(6):
        base = text(50 + family, int(random.integers(12, 400))).split()
        for _ in range(60):  # near copies, some within the limit of a link and some beyond
            copy = list(base)
            for place in random.integers(0, len(copy), int(random.integers(0, max(2, len(copy) // 25)))):
                copy[place] = "changed" + str(random.integers(1000))
            texts.append(" ".join(copy))
    short = text(8, 8)  # four shingles, all of them among the five of a text with one word more
    texts += [short, short + " end", "start " + short, text(10, 8) + " alone", text(11, 7), text(11, 7) + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [set(shingle_set(value).tolist()) for value in texts]
    lowest = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        union = len(sets[i] | sets[j])
        if union and 100 * len(sets[i] & sets[j]) >= 80 * union and lowest[i] != lowest[j]:
            low, high = sorted((lowest[i], lowest[j]))
            lowest = [low if one == high else one for one in lowest]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in group_near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), lowest[i]) for i in range(len(texts))}
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_spans_equal_brute_force(spark):
    shared = text(1, 12).split()
    texts = [None, "", " ".join(shared[:5]), "x " + " ".join(shared) + " y", " ".join(shared[:9]) + "\n z", "a b " * 20, text(5, 50)]
    found = remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), window=6)
    words = [(value or "").split() for value in texts]
    windows = [tuple(own[i : i + 6]) for own in words for i in range(len(own) - 5)]
    for row in found.collect():
        own, gone = words[row.doc_id], set()
        for i in range(len(own) - 5):
            if windows.count(tuple(own[i : i + 6])) > 1:
                gone.update(range(i, i + 6))
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(word for i, word in enumerate(own) if i not in gone)


def test_edited_benchmark_items_are_found(spark):
    item = text(1, 40).split()
    edited = [word for i, word in enumerate(item) if i % 11] + ["end"]
    edited[17] = "other"
    texts = [None, "", text(2, 500), text(3, 300) + " " + " ".join(edited) + " " + text(4, 300), " ".join(item)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {row.doc_id: row for row in find_benchmark_items(docs, items).collect()}
    assert set(found) == {3, 4} and {row.item_id for row in found.values()} == {7}
    assert found[4].score == 1 and 0.5 < found[3].score < 1
    assert 298 <= found[3].first_word <= 302 and 330 <= found[3].last_word <= 340
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_benchmark_items_with_many_replaced_words_are_found(spark):
    # made-up items; every second one also has an exact copy in another document
    random = np.random.default_rng(3)
    items = [text(100 + i, 38) for i in range(30)]
    docs = [(100 + i, item) for i, item in enumerate(items) if i % 2]
    for i, item in enumerate(items):
        copy = item.split()
        for place in random.choice(38, (8, 10, 11)[i % 3], replace=False):
            copy[place] = f"changed{place}"
        docs.append((i, " ".join([text(200 + i, 100), *copy, text(300 + i, 100)])))
    found = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"),
    )
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == sorted((i, i % 100) for i, _ in docs)


def test_private_data_gets_consistent_surrogates(spark):
    # made-up people, numbers and secrets
    first = "Mrs. Anna Lee <anna@site.org> called +1 (386) 555-3733 and 386-555-3733; password=abcdef123456 v3.0.1"
    rows = [(1, first, 5), (None, "ANNA@site.org", 6), (2, None, 7), (3, "nothing here", 8), (3, "10.1.2.3", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_replaced int")
    found = {(row.doc_id, row.n_replaced): row.text for row in replace_private_data(docs, "key").collect()}
    changed = found[1, 5]
    assert changed.startswith("Mrs. ") and changed.endswith(" v3.0.1") and "password=" in changed
    assert not any(value in changed for value in ("Anna", "anna@", "555-3733", "abcdef123456"))
    assert found[None, 1] in changed and found[2, 0] is None and found[3, 0] == "nothing here"
    numbers = [changed[changed.index("+1 (") + 4 :][:13], changed.split(" and ")[1][:12]]
    assert numbers[0].replace(") ", "-") == numbers[1]


def test_colliding_surrogates_are_drawn_again(spark):
    values = spark.createDataFrame([("secret", str(i)) for i in range(6)], "kind string, value string")

    def poor(key, kind, value, draw):  # collides with values and with other surrogates at first
        return F.when(draw == 0, F.lit("3")).when(draw == 1, F.lit("same")).otherwise(F.concat(F.lit("s"), value))

    found = [row.surrogate for row in draw_surrogates(values, "key", poor).collect()]
    assert len(found) == len(set(found)) == 6 and "3" not in found


def test_secrets_without_ascii_letters_are_replaced(spark):
    # made-up secrets
    secrets = ["********", "парольпароль", "密码密码密码密码", "--------1"]
    docs = spark.createDataFrame([(i, f"password={one} end") for i, one in enumerate(secrets)], "doc_id bigint, text string")
    found = {row.doc_id: row.text for row in replace_private_data(docs, "key").collect()}
    for i, one in enumerate(secrets):
        assert found[i].startswith("password=") and found[i].endswith(" end") and one not in found[i]


def test_secrets_are_replaced_to_their_end(spark):
    # made-up secrets
    texts = ["Password: {}abcdef12 end", "API_KEY={}123456789:AAHabc=def end", "\"token\": \"{}first part second part\" end"]
    rows = [(i, one.format("")) for i, one in enumerate(texts)]
    found = replace_private_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "key")
    for row in found.collect():
        label, rest = texts[row.doc_id].split("{}")
        assert row.n_replaced == 1 and row.text.startswith(label) and row.text.endswith(" end")
        assert not any(part in row.text for part in ("abcdef12", "123456789", "AAHabc", "def end", "first", "second", "part"))
        assert len(row.text) == len(label + rest)


def test_values_outnumber_surrogates_of_their_length(spark):
    # made-up names, mail addresses and numbers, more than there are short surrogates for
    names = spark.range(120_000).select(F.lit("man").alias("kind"), F.concat(F.lit("Name"), "id").alias("value"))
    mails = spark.range(900).select(F.lit("mail").alias("kind"), F.concat(F.lit("a@b.c"), "id").alias("value"))
    phones = spark.range(1000, 10_000).select(F.lit("phone").alias("kind"), F.col("id").cast("string").alias("value"))
    drawn = draw_surrogates(names.unionByName(mails).unionByName(phones), "key")
    assert drawn.count() == drawn.select("surrogate").distinct().count() == 129_900
    numbers = {f"{i}" for i in range(1000, 10_000)}
    rows = [(0, "call +1 23 45 or +1 2345"), (1, "; ".join(f"+1 {number}" for number in numbers))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    one, other = replace_private_data(docs, "key").where("doc_id = 0").first().text[len("call +1 ") :].split(" or +1 ")
    assert one.replace(" ", "") == other and other not in numbers


def test_toxicity_is_learned_from_labels(spark):
    # "grumble" stands in for abuse
    rows = [(i, text(i, 80) + (" grumble1 grumble2" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {row.doc_id: row.score for row in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert scores[1000] == scores[1001] < 0.5
    assert {row.score for row in score_toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_tokenizer_folder_is_named():
    assert os.path.exists(word_tokenizer())
