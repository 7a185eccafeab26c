"""Operators on documents against brute force over small made-up texts."""

import collections
import math
import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import fingerprints, lm, mixing, ngram_join, pieces, quality, suffixes, token_files

SCHEMA = "doc_id long, text string, source string, row string, hash long, key string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def made_up() -> list[tuple]:
    """Copies, near copies, shared passages, null, empty, tiny and repeated texts,
    null and repeated ids, and extra columns whose names operators may use."""
    base, passage = words(1, 120), " ".join(words(2, 60))
    near = [*base[:50], "changed", *base[51:]]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(base[:90]), None, "", "a b", "a b", "x", " \n ",
             f"{' '.join(words(3, 80))} {passage} end", f"{passage} start {' '.join(words(4, 70))}", " ".join(words(5, 3000)),
             " ".join(["again and again"] * 60), "\n".join(base)]
    rows = [(i, text, ["s1", "s2", None][i % 3]) for i, text in enumerate(texts)]
    rows += [(None, " ".join(words(6, 60)), "s1"), rows[10], (7, " ".join(words(7, 55)), "s2")]
    return [(*row, "r", i, None) for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    w = (text or "").encode().split()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_similarity_join_finds_all_links(docs, none):
    rows = made_up()
    links = []
    for i, a in enumerate(rows):
        n = 0
        for j, b in enumerate(rows):
            x, y = shingles(a[1]), shingles(b[1])
            alike = len(x & y) >= 0.8 * len(x | y) if x and y else (a[1] or "") == (b[1] or "")
            n += i != j and alike
        links.append((a[0], n))
    found = ngram_join.similarity_classes(docs).collect()
    assert collections.Counter((r.doc_id, r.n_links) for r in found) == collections.Counter(links)
    classes = {(r.doc_id, r.text_id): r.class_id for r in found}
    assert {c for (i, _), c in classes.items() if i in (0, 1, 2, 14)} == {0}
    assert ngram_join.similarity_classes(none).count() == 0


def test_one_document_of_each_class_stays(docs, none):
    kept = ngram_join.keep_one_each(docs)
    assert kept.dtypes == docs.dtypes
    ids = sorted((r.doc_id if r.doc_id is not None else -1) for r in kept.collect())
    assert ids == [-1, 0, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13]
    assert ngram_join.keep_one_each(none).count() == 0


def test_runs_meet_the_target_recall():
    assert ngram_join.JoinPlan(recall=0.9).runs < ngram_join.JoinPlan().runs <= 12


def brute_repeats(rows: list[tuple], length: int) -> list[tuple]:
    first, found = {}, []
    for doc_id, text in rows:
        data = (text or "").encode()
        covered = [False] * len(data)
        own = {data[i:i + length] for i in range(len(data) - length + 1)}
        for i in range(len(data) - length + 1):
            if data[i:i + length] in first:
                covered[i:i + length] = [True] * length
        first |= dict.fromkeys(own)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        found.append((doc_id, bytes(b for b, c in zip(data, covered) if not c), sum(covered), spans))
    return found


@pytest.mark.parametrize("length", [50, 30])
def test_repeats_are_removed_as_by_brute_force(docs, none, length):
    rows = sorted([(r[0], r[1]) for r in made_up()], key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    found = suffixes.remove_repeats(docs, length).select("row.doc_id", "kept", "n_removed", "n_spans").collect()
    plain = collections.Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found)
    assert plain == collections.Counter(brute_repeats(rows, length))
    assert suffixes.drop_repeats(docs).dtypes == docs.dtypes
    assert suffixes.drop_repeats(none).count() == 0


def test_long_runs_of_one_character_are_cut_exactly(spark):
    dashes, shared = "-" * 100_000, " ".join(words(31, 60))
    rows = [(1, f"{' '.join(words(32, 40))} {dashes} {shared}"), (2, f"{dashes} {' '.join(words(33, 40))} {shared}"),
            (3, f"{' '.join(words(34, 40))} {shared} {'-' * 70_000}")]
    found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.row.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == brute_repeats(rows, 50)


def test_texts_are_cut_by_one_python_worker_a_task(spark, capsys):
    passage = " ".join(words(35, 40))
    # Made up so that the repeated bytes begin with the last byte of another character.
    rows = [(1, f"one é{passage}"), (2, f"two ĩ{passage} end")]
    cut = suffixes.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, cut.collect())) == [rows[0], (2, "two  end")]
    capsys.readouterr()
    cut.explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "EvalPython" not in plan


def test_a_phrase_in_many_surroundings_is_cut_exactly(spark):
    phrase, passage = "from our own correspondent in the capital", " ".join(words(41, 30))
    rows = [(i, f"{' '.join(words(50 + i, 12))} {phrase} {' '.join(words(50 + i % 30, 9))} {passage if i % 9 == 0 else '-' * (i + 40)}")
            for i in range(60)]
    for most in (0, 5, 4096):
        found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), hot_stretches=most).collect()
        assert sorted((r.row.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == brute_repeats(rows, 50)


def test_equal_prefixes_match_sorted_suffixes():
    import numpy as np

    rng = random.Random(4)
    parts = list(dict.fromkeys("".join(rng.choice("ab") for _ in range(rng.randint(6, 30))).encode() for _ in range(50)))
    text = b"".join(part + b"\0" for part in parts)
    order, number = suffixes.equal_prefixes(np.frombuffer(text, np.uint8), 6)
    heads = {int(start): text[start:start + 6] for start in order if b"\0" not in text[start:start + 6] and start + 6 <= len(text)}
    groups = collections.defaultdict(set)
    for start, n in zip(order, number):
        if int(start) in heads:
            groups[heads[int(start)]].add(int(n))
    assert all(len(numbers) == 1 for numbers in groups.values())
    assert len({n for numbers in groups.values() for n in numbers}) == len(groups)


def test_scores_are_normalised_and_beat_word_counts(spark, none):
    rng = random.Random(3)
    # Two made-up languages whose words never follow each other.
    texts = [" ".join(rng.choice(words(9 + i % 2, 40)) for _ in range(60)) for i in range(80)]
    rows = [(i, text, i % 7 == 2) for i, text in enumerate([*texts, None, "", "Unseen WORDS"])]
    plan = lm.ModelPlan(frequent=60, endings=20, dimensions=8, steps=200)
    found = {r.doc_id: r for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), plan).collect()}
    count = collections.Counter(t for _, x, out in rows if not out for t in [*lower(x), None])
    total, different = sum(count.values()), len(count)
    for i, text, out in rows:
        tokens = [*lower(text), None]
        base = sum(math.log10((count[t] + 1) / (total + different + 1)) for t in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(count[t] > 0 for t in tokens), total)
        assert found[i].base_score == pytest.approx(base)
    held = [r for r in found.values() if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    empty = none.select("doc_id", "text", F.lit(False).alias("held_out"))
    assert lm.score_texts(empty, plan).count() == 0


def test_texts_stay_where_they_lie_while_words_are_counted(spark, monkeypatch):
    # made-up texts, one of them repeated, and words that only a held-out text has
    texts = [(1, "red green red", False), (1, "red green red", False), (None, "blue", False), (2, None, False), (3, "red pink", True), (None, " ", True)]
    stored, store = [], lm.scratch_table
    monkeypatch.setattr(lm, "scratch_table", lambda df, label: stored.append(df) or store(df, label))
    plan = lm.ModelPlan(frequent=1, endings=20, dimensions=4, steps=20, own_from=2)
    scores = lm.score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean"), plan)
    # in training: red 4, green 2, blue 1, four ends
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(10**r.base_score * 16**r.n_tokens)) for r in scores.collect()) == [
        (0, 1, 1, 5), (0, 2, 2, 10), (1, 4, 4, 375), (1, 4, 4, 375), (2, 1, 1, 5), (3, 3, 2, 25)]
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") for df in stored] == [0]


def lower(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_model_probabilities_sum_to_one():
    import numpy as np

    plan = lm.ModelPlan(frequent=5, endings=4, dimensions=4, steps=300)
    counts = np.zeros((10, 10), np.int64)
    counts[np.arange(10), (np.arange(10) + 1) % 10] = 100
    found = np.exp(lm.fit(counts, plan))
    assert np.allclose(found.sum(1), 1, atol=1e-4)
    assert (found.argmax(1) == (np.arange(10) + 1) % 10).mean() > 0.8


def test_words_are_contexts_of_their_own(spark):
    # made-up texts: "...xing" and "...ying" end alike, but different words follow them
    rng = random.Random(3)
    pairs = [(f"k{i}xing", ["left", "right"][i % 2]) for i in range(40)]
    texts = [" ".join(word for _ in range(30) for word in rng.choice(pairs)) for _ in range(140)]
    rows = spark.createDataFrame([(i, text, i % 7 == 2) for i, text in enumerate(texts)], "doc_id long, text string, held_out boolean")
    plan = lm.ModelPlan(frequent=2, endings=20, dimensions=8, steps=300, own_steps=100, own_rate=0.3, own_tie=1)

    def held_out(plan):
        return sum(r.score for r in lm.score_texts(rows, plan).where("held_out").collect())

    n_pairs = 20 * 30
    assert held_out(plan) - held_out(replace(plan, own_from=1 << 40)) > 0.7 * n_pairs * math.log10(2)


def test_scores_do_not_depend_on_groups_of_documents(spark, monkeypatch):
    often = " ".join(" ".join([word] * n) for word, n in [("the", 9), ("of", 8), ("to", 7), ("in", 6), ("is", 5)])
    texts = [" ".join([often, *words(i % 5, 40)]) for i in range(60)]  # made up
    rows = spark.createDataFrame([(i, text, i % 7 == 2) for i, text in enumerate(texts)], "doc_id long, text string, held_out boolean")
    plan = lm.ModelPlan(frequent=5, endings=10, dimensions=4, steps=50, own_from=10)

    def scores():
        return [r.score for r in lm.score_texts(rows, plan).orderBy("doc_id").collect()]

    together = scores()
    monkeypatch.setattr(lm, "GROUP_BYTES", 2000)
    assert scores() == pytest.approx(together, rel=1e-3)


def test_contexts_come_back_from_fewer_bytes():
    import numpy as np

    kind = lm.ModelPlan().context
    contexts = np.zeros(5000, kind)
    contexts["expected"] = np.random.default_rng(1).normal(0, 1, contexts["expected"].shape)
    contexts["normaliser"] = np.arange(5000)
    packed = lm.pack_contexts(contexts)
    assert len(packed) < 0.9 * contexts.nbytes
    assert (lm.unpack_contexts(packed, kind) == contexts).all()


def test_quality_keeps_prose_only(docs, none):
    found = {r.hash: r for r in docs.select("hash", quality.quality(F.col("text")).alias("q")).select("hash", "q.*").collect()}
    assert found[4].n_words == found[5].n_words == 0 and found[4].base_failed and not found[4].kept
    assert found[13].n_repeat_words == found[13].n_words == 180 and not found[13].kept
    assert quality.keep_good(docs).dtypes == docs.dtypes
    assert quality.keep_good(none).count() == 0


def test_quality_keeps_prose_in_any_script(spark):
    texts = {path.stem: path.read_text("utf-8") for path in (Path(__file__).parent / "prose").glob("*.txt")}
    # Made-up junk: a bar of links, and one sentence said over and over.
    rng = random.Random(8)
    texts["links"] = " | ".join("".join(rng.choice(["er", "th", "an", "tion", "ing", "re"]) for _ in range(4)) for _ in range(900))
    texts["again"] = "the same few words come back once more " * 60
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    assert {r.name for r in quality.keep_good(rows).collect()} == {"english", "greek", "hindi", "russian"}


def test_pieces_restore_every_text(docs, none):
    tables = pieces.read_vocabulary()
    found = pieces.add_pieces(docs, tables)
    assert found.where("not restored").count() == 0
    decoded = found.withColumn("decoded", pieces.decode(F.col("token_ids"), tables, docs.sparkSession))
    assert decoded.where("decoded != coalesce(text, '')").count() == 0
    assert found.where("text is null").first().n_tokens == 0
    assert pieces.add_pieces(none, tables).count() == 0


def test_texts_that_do_not_come_back_are_told():
    lossy = pieces.vocabulary(["▁a", "b", *[f"<{b}>" for b in range(256)]], [-1.5] * 258, {b: 2 + b for b in range(256)})
    lossy["raw"][1] = b"?"  # a piece that decodes to something else
    assert pieces.encode_texts(pa.array(["a c", "a b", None]), pieces.Encoder(lossy))[1] == [True, False, True]


def test_new_words_are_searched_a_bounded_number_at_a_time(monkeypatch):
    tables = pieces.vocabulary(["a", "b", "▁", "▁a", "ab", *[f"<{b}>" for b in range(256)]], [-2.0, -2.5, -3.0, -2.2, -2.1, *[0.0] * 256],
                               {b: 5 + b for b in range(256)})
    texts = [f"{'a' * i} {'b' * i}" for i in range(1, 30)]
    whole, sizes, search = pieces.Encoder(tables).encode(texts), [], pieces.Encoder.best_paths
    monkeypatch.setattr(pieces, "SEARCH_WORDS", 7)
    monkeypatch.setattr(pieces.Encoder, "best_paths", lambda self, words: sizes.append(len(words)) or search(self, words))
    assert pieces.Encoder(tables).encode(texts) == whole
    assert max(sizes) == 7 and sum(sizes) == 58


def test_best_path_has_the_highest_score():
    names = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    scores = [-2.5, -3.1, -3.3, -2.2, -4.1, -1.3, -5.9]
    byte_ids = {b: len(names) + b for b in range(256)}
    tables = pieces.vocabulary([*names, *[f"<{b}>" for b in range(256)]], [*scores, *[0.0] * 256], byte_ids)
    encoder = pieces.Encoder(tables)

    def best(rest: str) -> float:
        return max((s + best(rest[len(n):]) for n, s in zip(names, scores) if rest.startswith(n)), default=-1e9) if rest else 0.0

    for text in ("▁abab", "▁baab", "▁a▁bba"):
        assert sum(scores[i] for i in encoder.best_path(text.encode())) == pytest.approx(best(text))
    assert encoder.best_path("é".encode()) == [byte_ids[b] for b in "é".encode()]


def test_token_files_give_back_the_ids(docs, none):
    from tokenizers import Tokenizer

    model = token_files.read_model()
    tokenizer = Tokenizer.from_str(model)
    ids = {}
    for doc_id, text, *_ in made_up():
        ids.setdefault(doc_id, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    for bits in (False, True):
        found = token_files.read_documents(token_files.write_token_files(docs, model, bits=bits)).orderBy("start").collect()
        place = 0
        for row in found:
            assert row.start == place
            assert [int.from_bytes(row.ids[i:i + 4], "little") for i in range(0, len(row.ids), 4)] in ids[row.doc_id]
            place += row.n_tokens
        assert place == sum(len(x) for xs in ids.values() for x in xs)
    assert token_files.read_documents(token_files.write_token_files(none, model)).count() == 0


def test_added_tokens_keep_their_ids():
    from tokenizers import Tokenizer

    model = token_files.read_model()
    plain, encoder = Tokenizer.from_str(model), token_files.WordEncoder(model)
    for text in ["an end<|endoftext|>", "<|endoftext|><|endoftext|>", " a <|endoftext| > b", ""]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_mix_follows_the_targets(spark, none):
    rows = [(i, " ".join(words(i, 100)), ["a", "b", "c", None][i % 4]) for i in range(400)] + [(400, None, "a"), (401, "", "d")]
    found = mixing.mix_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    source = {r[0]: r[2] for r in rows}
    taken, target = collections.Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(40_000)
    assert all(abs(taken[s] - t) <= 0.02 * t + 64 for s, t in target.items())
    assert mixing.mix_counts(none).count() == 0
    assert mixing.mix_documents(none).dtypes == none.dtypes


def test_fingerprints_agree_as_weighted_sets_overlap(spark):
    a, b = words(20, 400), words(20, 300) + words(21, 100)
    texts = [(0, " ".join(a)), (1, " ".join(b)), (2, " ".join(a)), (3, None), (4, "")]
    rows = {r.k: r.fingerprint for r in fingerprints.fingerprints(spark.createDataFrame(texts, "k long, text string"), ["k"]).collect()}
    assert rows[0] == rows[2] and rows[3] == rows[4]
    x, y = collections.Counter(a), collections.Counter(b)
    pair = spark.createDataFrame([(rows[0], rows[1])], "a string, b string")
    near = pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]
    assert abs(near - (x & y).total() / (x | y).total()) < 0.2


def test_fingerprints_follow_weights(spark):
    # few words with very different weights: agreement is the overlap of the weights, on average
    near, exact = [], []
    texts = [(i, " ".join(f"w{i // 2}x{k}" for k in range(6) for _ in range(1 + (k * (3 + 8 * (i % 2))) % 13))) for i in range(200)]
    rows = fingerprints.fingerprints(spark.createDataFrame(texts, "k long, text string"), ["k"])
    one, two = rows.where("k % 2 = 0"), rows.where("k % 2 = 1").select((F.col("k") - 1).alias("k"), F.col("fingerprint").alias("other"))
    found = {r.k: r.near for r in one.join(two, "k").select("k", fingerprints.likeness(F.col("fingerprint"), F.col("other")).alias("near")).collect()}
    for i in range(0, 200, 2):
        x, y = (collections.Counter(texts[j][1].split()) for j in (i, i + 1))
        near.append(found[i])
        exact.append((x & y).total() / (x | y).total())
    assert abs(sum(near) / len(near) - sum(exact) / len(exact)) < 0.03
