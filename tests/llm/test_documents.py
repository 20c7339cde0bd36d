"""Corpus operators on small tables made here, against direct versions in plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crashlens.llm import lines, mixing, passages, pieces, quality, sharding, simhash, token_counts

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string, gone string"
ODD_TEXTS = [None, "", "   \n\n ", "one", "one two", "é　ß  x\t\ty\n", "same words again here", "same words again here",
             "word " * 3000, "<|endoftext|> <s> ▁ \x1c 😀"]


def sentences(rng, n: int) -> list[str]:
    return [f"{''.join(map(chr, 97 + rng.integers(0, 26, 6)))}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    base = [" ".join(sentences(rng, 120)) for _ in range(12)]
    near = [" ".join([*x.split()[:60], "changed", *x.split()[61:]]) for x in base[:6]]
    return ODD_TEXTS + base + near + base[:2]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows too: a null doc_id, a repeated row, nulls in every column and names that operators use themselves."""
    rows = [(i, x, "en", "s", None, "a", "b", "c") for i, x in enumerate(texts)]
    rows += [(None, "no id at all", None, None, None, None, None, None), rows[11]]
    return spark.createDataFrame(rows, LAYOUT)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], LAYOUT)


def test_simhash_groups_match_all_pairs(docs, texts):
    found = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert len(found) == len(texts) + 1
    bits = [simhash.simhash(None if x is None else x.encode()) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert [found[i].component_id for i in range(len(texts))] == group
    assert found[0].fingerprint == "0" * 16 and found[0].component_id == 0


def test_large_subtrees_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_LEAVES", 16)
    rng = np.random.default_rng(5)
    bits = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
                      for c in rng.integers(0, 2**62, 3) for _ in range(40)]).astype(np.uint64)
    leaves = spark.createDataFrame([(int(x.view(np.int64)), i) for i, x in enumerate(bits)], "bits long, node long")
    found = dict(map(tuple, simhash.smallest_reachable(simhash.fingerprint_links(leaves)).collect()))
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3)
    assert [found.get(i, i) for i in range(len(bits))] == simhash._roots(len(bits), a, b).tolist()


def test_one_document_of_each_near_duplicate_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert len(set(r.doc_id for r in kept.collect()) & {6, 7}) == 1


def test_shards_are_even_and_gapless(docs):
    rows = sharding.assign_shards(docs, "doc_id", 5).collect()
    assert len(rows) == docs.count()
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 5
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))


def test_one_more_shard_moves_few_rows_and_a_hot_key_overflows(spark):
    ids = spark.range(4000).withColumnRenamed("id", "key")
    before, after = ({r.key: r["shard"] for r in sharding.assign_shards(ids, "key", n, slack=0.25).collect()} for n in (8, 9))
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)
    hot = sharding.assign_shards(spark.range(900).selectExpr("if(id < 600, 1, id) AS key"), "key", 6).groupBy("shard").count()
    assert [r["count"] for r in hot.collect()] == [150] * 6


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    cache = f"{scratch}/cache"
    expected = {i: len(library.encode(x or "", add_special_tokens=False).ids) for i, x in enumerate(texts)}
    for _ in range(2):  # the second run finds every count in the cache
        found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, cache).collect() if r.doc_id is not None}
        assert found == expected
        assert spark.read.parquet(cache).count() == len({x or "" for x in texts}) + 1


def test_pieces_equal_the_library_and_decode_to_the_text(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = {r.doc_id: r for r in pieces.encode_documents(docs, pieces.default_model()).collect()}
    for i, text in enumerate(texts):
        assert rows[i].piece_ids == library.encode(text or "")
        assert rows[i].restored == ("▁" not in (text or ""))  # the library's own mark decodes to a space


def test_base_counts_match_a_direct_count(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        own = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.base_counts(None if text is None else text.encode()) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(own) - len(set(own)), len(again))


def test_word_model_probabilities_add_up_and_odd_spelling_is_rejected(spark):
    rng = np.random.default_rng(1)
    syllables = ["ba", "do", "ke", "li", "mu", "ra", "so", "ti"]
    plain = [" ".join("".join(rng.choice(syllables, 3)) for _ in range(80)) for _ in range(60)]
    soup = " ".join("#%" + x.upper() + "$$&" for x in sentences(rng, 80))  # made up for the test
    docs = spark.createDataFrame([(i, x, "xx") for i, x in enumerate([*plain, soup])], "doc_id long, text string, lang string")
    model = quality.fit_word_model(docs)
    context = int.from_bytes(b"  b", "big") << 8
    total = np.exp(model._log_p(quality._lang_code("xx"), context + np.arange(256))).sum()
    assert total == pytest.approx(1, abs=1e-3)
    kept = {r.doc_id: r.kept for r in quality.score_quality(docs).collect()}
    assert all(kept[i] for i in range(60)) and not kept[60]


def test_lines_one_word_apart_are_removed_and_the_earliest_stays(spark):
    line = "the quick brown fox jumps over the lazy dog today"
    rows = [(1, f"{line}\nunique first"), (2, f"alone\n{line.upper()}\nshort one"), (3, line.replace("lazy", "sleepy")),
            (4, line.replace("quick ", "")), (5, f"very {line}\nshort two"), (6, line.replace("quick", "slow").replace("lazy", "old")),
            (7, f"{line}\n\n{line}"), (None, line), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert out == {1: f"{line}\nunique first", 2: "alone\nshort one", 3: "", 4: "", 5: "short two", 6: rows[5][1], 7: "",
                   None: line, 8: None}


def _one_word_apart(a: list[str], b: list[str]) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    bases = [list(rng.choice(list("abcdefgh"), rng.integers(7, 13))) for _ in range(60)]
    texts = []
    for _ in range(120):
        text = []
        for _ in range(rng.integers(1, 5)):
            words = list(bases[rng.integers(60)])
            at, change = rng.integers(len(words)), rng.integers(4)
            if change < 3:  # left out, put in or changed
                words[at:at + (change != 1)] = ["x"] if change else []
            text.append(words)
        texts.append(text)
    seen, expected = [], {}
    for doc_id, text in enumerate(texts):
        for number, words in enumerate(text):
            if any(words == x or min(len(words), len(x)) >= lines.MIN_FUZZY_WORDS and _one_word_apart(words, x) for x in seen):
                expected.setdefault(doc_id, []).append(number)
            seen.append(words)
    docs = spark.createDataFrame([(i, "\n".join(map(" ".join, text))) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.lines for r in lines.repeated_lines(docs).collect()} == expected


def test_passages_are_found_with_edits_and_clean_texts_left_alone(spark):
    rng = np.random.default_rng(2)
    shared = sentences(rng, 60)
    changed = [*shared[:20], "other", *shared[21:40], *shared[41:50], "new", *shared[50:]]
    rows = [(1, " ".join(sentences(rng, 30) + shared)), (2, " ".join(changed + sentences(rng, 40))),
            (3, " ".join(sentences(rng, 300))), (4, " ".join(shared)), (5, None), (6, "")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.source_id, r.source_start, r.source_end, r.n_edits) for r in found) == [
        (2, 0, 60, 1, 30, 90, 3), (4, 0, 60, 1, 30, 90, 0)]


def test_passages_with_up_to_a_fifth_of_their_words_changed_are_found(spark):
    rng = np.random.default_rng(7)
    rows, n = [], 0
    for size in (60, 75, 100):
        for rate in (0.1, 0.15, 0.19):
            for _ in range(20):
                shared = sentences(rng, size)
                changed = np.array(shared, object)
                changed[rng.choice(np.arange(1, size - 1), int(rate * size), replace=False)] = "other"
                rows += [(2 * n, " ".join(sentences(rng, 30) + shared)), (2 * n + 1, " ".join([*changed, *sentences(rng, 30)]))]
                n += 1
    evenly = sentences(rng, 55)  # no eight words in a row are left
    rows += [(2 * n, " ".join(evenly)), (2 * n + 1, " ".join("other" if i % 8 == 7 else x for i, x in enumerate(evenly)))]
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= {(2 * i + 1, 2 * i) for i in range(n + 1)} and (2 * n + 1, 2 * n) in found
    assert len(found) >= 0.95 * n


def test_a_passage_put_together_from_earlier_texts_is_found_where_it_stands_whole(spark):
    rng = np.random.default_rng(8)
    first, last = sentences(rng, 30), sentences(rng, 30)
    rows = [(i, " ".join(sentences(rng, 40) + x + sentences(rng, 40))) for i, x in ((1, first), (2, last), (8, first + last), (9, first + last))]
    for table in (rows, [*rows, rows[2]]):  # a repeated row only repeats the result
        found = passages.repeated_passages(spark.createDataFrame(table, "doc_id long, text string")).collect()
        assert {(r.doc_id, r.start_word, r.end_word, r.source_id, r.source_start, r.n_edits) for r in found} == {(9, 40, 100, 8, 40, 0)}


def test_a_common_line_all_over_a_text_is_compared_in_one_row(spark, monkeypatch):
    rng = np.random.default_rng(9)
    line, first, last = sentences(rng, 12), sentences(rng, 60), sentences(rng, 60)
    often = [[word for _ in range(30) for word in line + sentences(rng, 8)] for _ in range(5)]
    texts = [line + sentences(rng, 200) + first + sentences(rng, 500) + last, *often, first + sentences(rng, 400) + last]
    counts, stored = {}, passages.stored

    def counted(df, name):
        result = stored(df, name)
        counts[name] = result.count()
        return result

    monkeypatch.setattr(passages, "stored", counted)
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(map(" ".join, texts))), "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(6, 0, 60, 0, 212, 272, 0), (6, 460, 520, 0, 772, 832, 0)}
    assert counts["passage-chains"] == len(often) + 2  # the two passages are far apart


def test_mixture_meets_its_targets_and_knows_held_out_documents(spark):
    rng = np.random.default_rng(4)
    words = {"good": sentences(rng, 50), "junk": sentences(rng, 50), "toxic": sentences(rng, 50)}
    truth = rng.choice(list(words), 400, p=[0.5, 0.3, 0.2])
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[d], 40))) for i, d in enumerate(truth)], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, str(d)) for i, d in enumerate(truth) if i % 2], "doc_id long, domain string")
    rows = mixing.mix_documents(docs, labelled, {"good": 0.8, "junk": 0.15, "toxic": 0.05}).collect()
    assert np.mean([r.domain == truth[r.doc_id] for r in rows if r.doc_id % 2 == 0]) > 0.95
    tokens = sum(np.array(r.p) * r.n_tokens * r.rate for r in rows)
    assert tokens / tokens.sum() == pytest.approx([0.8, 0.15, 0.05], abs=2e-3) and min(r.rate for r in rows) >= 0


def test_good_documents_stay_when_unwanted_ones_are_rare(spark):
    rng = np.random.default_rng(6)
    words = {"good": sentences(rng, 50), "junk": sentences(rng, 50), "toxic": sentences(rng, 50)}
    shares = {"good": 0.92, "junk": 0.06, "toxic": 0.02}
    for n_junk, fewest, most in ((4, 4, 4), (100, 15, 40)):  # below its share, and far above
        truth = ["good"] * 394 + ["junk"] * n_junk + ["toxic"] * 2
        docs = spark.createDataFrame([(i, " ".join(rng.choice(words[d], 40))) for i, d in enumerate(truth)], "doc_id long, text string")
        labelled = spark.createDataFrame(list(enumerate(truth)), "doc_id long, domain string")
        kept = Counter(truth[r.doc_id] for r in mixing.apply_mixture(docs, labelled, shares, mixing.UNWANTED).collect())
        assert kept["good"] >= 0.98 * 394 and fewest <= kept["junk"] <= most


def test_operators_accept_odd_and_empty_tables(spark, docs, nothing, scratch):
    labelled = spark.createDataFrame([], "doc_id long, domain string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for frame, name in ((docs, "odd"), (nothing, "none")):
        n = frame.count()
        whole = [lines.drop_repeated_lines(frame), mixing.apply_mixture(frame, labelled, {"good": 0.9, "junk": 0.1})]
        kept = [quality.drop_low_quality(frame), simhash.drop_near_duplicates(frame)]
        assert all(x.columns == frame.columns for x in whole + kept)
        assert whole[0].count() == n and all(x.count() <= n for x in whole + kept)
        assert sharding.assign_shards(frame, "doc_id", 3).count() == n
        assert token_counts.count_tokens(frame, path, f"{scratch}/{name}").count() == n
        assert pieces.encode_documents(frame, pieces.default_model()).count() == n
        assert quality.score_quality(frame).count() == n
        assert passages.repeated_passages(frame).count() >= 0
