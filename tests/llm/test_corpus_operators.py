"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.chunked_bpe import ChunkEncoder, decode_documents, encode_documents
from cohortlens.llm.components import Forest, connected_components
from cohortlens.llm.embedding_dedup import embedding_links
from cohortlens.llm.exact_dedup import exact_duplicates, grow_directory
from cohortlens.llm.language_id import identify_languages, train_language_model
from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.range_coder import decode_block, encode_block
from cohortlens.llm.repeated_text import remove_repeats
from cohortlens.llm.simhash_dedup import band_masks, close_pairs, fingerprint, simhash_duplicates, string_hashes, text_fingerprints
from cohortlens.llm.suffix_arrays import common_prefixes, string_ranks, suffix_array
from cohortlens.llm.token_counts import count_document_tokens
from cohortlens.llm.token_store import read_tokens, write_tokens
from cohortlens.llm.word_tokens import WordEncoder
from cohortlens.session import work_folder

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up texts with copies, repeated passages, blanks, a very long one and odd characters."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdéß") for _ in range(r.randint(1, 8))) for _ in range(300)]
    passage = " ".join(r.choices(words, k=60))
    found = [" ".join(r.choices(words, k=r.randint(1, 120))) for _ in range(40)]
    found += [found[0], found[1] + " ", found[2].replace(" ", "\n"), passage + found[3], found[4] + passage, passage]
    found += ["", None, " \t\n", "!?", "x" * 3000, "of of " * 500, "<|endoftext|> a   b\n\n c\x1cd", passage * 40]
    return [(i, t) for i, t in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with a repeated row, a row without an id, and columns whose names operators use themselves."""
    rows = [(i, t, "k", 1) for i, t in [*texts(), (0, texts()[0][1]), (None, "lost")]]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component_id int").repartition(3)


def test_exact_duplicates(docs):
    got = exact_duplicates(docs, bucket_bytes=500).collect()
    groups = {}
    for i, t in [*texts(), texts()[0]]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = sorted((i, min(g)[1], len(g), hashlib.sha256(n.encode()).hexdigest()) for n, g in groups.items() for _, i in g)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sorted(r.doc_id for r in got if r.kept) == sorted(min(g)[1] for g in groups.values())


def test_directory_splits_only_overfull_buckets():
    directory = grow_directory({0: 90, 1: 5, 6: 5, 7: 5}, 3, 20)
    assert directory[0] != directory[1] and len(set(directory[4:])) == 1


def test_string_hashes():
    text = random.Random(4).randbytes(300)
    starts, sizes = np.arange(200), np.arange(200) % 70
    assert string_hashes(text, starts, sizes, 42).tolist() == [
        xxhash.xxh64_intdigest(text[a:a + n], 42) for a, n in zip(starts.tolist(), sizes.tolist())]


def test_fingerprints_of_many_texts():
    rows, want = [(t or "").encode() for _, t in texts()], []
    for row in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", row.lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
        want.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert text_fingerprints(rows).tolist() == want


def test_string_ranks():
    r = random.Random(8)
    for size, length in ((1, 1), (80, 3), (400, 7), (900, 100)):
        text = bytes(r.choices(b"ab", k=size)) * 2
        strings = [text[i:i + length] for i in range(len(text))]
        ranks = string_ranks(np.frombuffer(text, np.uint8), length).tolist()
        assert len(set(ranks)) == len(set(strings)) == len(set(zip(ranks, strings)))
        assert [s for _, s in sorted(zip(ranks, strings))] == sorted(strings)


def test_simhash(docs):
    got = {r.doc_id: r for r in simhash_duplicates(docs).collect()}
    marks = {i: fingerprint((t or "").encode()) for i, t in texts()}
    label = {i: i for i in marks}
    for _ in marks:
        label = {i: min(label[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{marks[i]:016x}", label[i]) for i in marks}


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_comparison(radius):
    r = np.random.default_rng(1)
    a = r.integers(0, 1 << 63, 300).astype(np.uint64)
    b = a[:200] ^ (np.uint64(1) << r.integers(0, 9, 200).astype(np.uint64)) ^ (np.uint64(1) << np.uint64(40))
    found = {(int(i), int(j)) for x, y in close_pairs(a, b, radius) for i, j in zip(x, y)}
    assert found == {(i, j) for i in range(300) for j in range(200) if int(a[i] ^ b[j]).bit_count() <= radius}
    for bits in (0, 10, 20, 30):
        assert all(any(not (x ^ y) & m for m in band_masks(radius, bits)) for x, y in
                   ((int(a[i]), int(b[j])) for i, j in found))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(99, 98), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {98: 98, 99: 98}
    forest = Forest(5)
    forest.link(np.array([4, 3]), np.array([3, 1]))
    assert forest.roots(np.arange(5)).tolist() == [0, 1, 2, 1, 1]


def test_suffix_array_and_prefixes():
    text = np.frombuffer(b"banana\0\0band" * 9, dtype=np.uint8)
    data, order = text.tobytes(), suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = [0] + [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])]
    assert common_prefixes(text, order, 30).tolist() == [min(30, n) for n in shared]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 6000])
def test_repeated_passages(docs, shard_bytes):
    seen, want = set(), {}
    for i, t in texts():
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            gone[at:at + 100] |= data[at:at + 100] in seen
            seen.add(data[at:at + 100])
        want[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, shard_bytes=shard_bytes).collect()} == want


@pytest.mark.parametrize("shard_bytes", [400, 1 << 20])
def test_repeated_row_that_shares_a_passage(spark, shard_bytes):
    r = random.Random(11)
    passage, *around = ("".join(r.choices("abcdefgh ", k=300)) for _ in range(41))  # made-up texts
    rows = [(i, around[2 * i] + passage + around[2 * i + 1]) for i in range(20)]
    got = remove_repeats(spark.createDataFrame(rows + rows[1:] * 2, "doc_id long, text string"), shard_bytes=shard_bytes)
    once = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), shard_bytes=shard_bytes)
    want = {x.doc_id: bytes(x.kept) for x in once.collect()}
    assert want[0].decode() == rows[0][1] and all(598 - 16 <= len(want[i]) <= 600 for i in range(1, 20))
    assert {(x.doc_id, bytes(x.kept)) for x in got.collect()} == set(want.items())


def test_packing_and_bpe(docs):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts()}
    pieces = {}
    for r in pack_documents(docs.distinct(), BYTE_BPE, longest=64).orderBy("start").collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.tokens) == 4 * r.length
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + bytes(r.tokens)
    assert {i: np.frombuffer(p, "<u4").tolist() for i, p in pieces.items()} == {i: [*w, 0] for i, w in want.items()}
    back = decode_documents(encode_documents(docs, BYTE_BPE), BYTE_BPE).collect()
    assert {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in back} == want
    assert {r.doc_id: r.text for r in back} == {i: tokenizer.decode(w, skip_special_tokens=False) for i, w in want.items()}


def test_chunk_joins_in_random_text():
    r = random.Random(2)
    rows = ["".join(r.choice("ab '\n\té.,!s1") for _ in range(20000)), "é" * 9000, "don't" * 900 + " " + "!" * 3000]
    encoder = ChunkEncoder(BYTE_BPE)
    assert [i.tolist() for i in encoder.encode([t.encode() for t in rows])] == [
        e.ids for e in encoder.words.tokenizer.encode_batch(rows, add_special_tokens=False)]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_word_encoder_keeps_little(path):
    r = random.Random(12)
    encoder = WordEncoder(path, most_bytes=60_000)
    kept = []
    for _ in range(30):  # made-up lines without spaces, words in capitals and signs next to words
        rows = ["".join(chr(r.randint(0x4E00, 0x9FFF)) for _ in range(2000)),
                "".join(r.choice(["Ab", "é", " ", "\n", "-", "'s", ".", "<|endoftext|>", "É", "ß", "7"]) for _ in range(300))]
        ids, lengths = encoder.encode([t.encode() for t in rows])
        want = [e.ids for e in encoder.tokenizer.encode_batch(rows, add_special_tokens=False)]
        assert lengths.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
        assert lengths.dtype == np.int64
        kept.append(encoder.kept_bytes)
    assert max(kept) < 120_000


def test_word_encoder_keeps_common_words():
    encoder, encoded = WordEncoder(WORD_BPE, most_bytes=40_000), []
    encode = encoder._encode_new
    encoder._encode_new = lambda words: encoded.extend(words) or encode(words)
    for i in range(20):  # made-up words, new in each text, between two common ones
        encoder.encode([" ".join(f"the of w{i}x{j}" for j in range(60)).encode()])
    assert encoded.count(b" of") == 1 and encoded.count(b" the") == 1 and encoder.kept_bytes < 80_000


def test_token_store(spark, docs):
    folder = work_folder(spark, "tokens")
    write_tokens(docs.distinct(), folder, WORD_BPE, end_id=2, block_tokens=500)
    got = read_tokens(spark, folder).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(WORD_BPE), 0
    for r, (i, t) in zip(got, texts(), strict=True):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.tokens, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_range_coder_round_trip_and_damage():
    r = np.random.default_rng(0)
    for ids in ([], [7], r.integers(0, 50000, 3000), np.zeros(5000), r.zipf(1.3, 9000) % 49000):
        ids = np.array(ids, dtype=np.uint32)
        assert decode_block(encode_block(ids)).tolist() == ids.tolist()
    damaged = bytearray(encode_block(np.arange(100, dtype=np.uint32)))
    damaged[-60] ^= 1
    with pytest.raises((ValueError, IndexError)):
        decode_block(bytes(damaged))


def test_languages(spark):
    r = random.Random(3)
    parts = {"xx": ["ka", "ro", "mi"], "yy": ["the", "ing", "sh"]}  # two made-up languages
    rows = [(i, " ".join("".join(r.choices(parts[x], k=3)) for _ in range(20)), x) for i in range(120) for x in [r.choice("xy") * 2]]
    known = spark.createDataFrame(rows[:80] + [(900, None, "xx"), (901, "abc", None)], "doc_id long, text string, lang string")
    odd = [(500, None, None), (501, "12 !?", None), (502, "", None)]
    got = {x.doc_id: x for x in identify_languages(spark.createDataFrame(rows[80:] + odd, known.schema),
                                                   train_language_model(known)).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows[80:])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (500, 501, 502))


def test_embeddings(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(60, 8))
    x = np.concatenate([base, base[:20] + r.normal(size=(20, 8)) * 0.15, base[:5] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [None] * 8)]
    got = {v.vec_id: v for v in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell=9).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    forest = Forest(len(x))
    forest.link(*np.nonzero(near))
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == forest.roots(np.arange(len(x))).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 205))


def test_rescaled_embeddings_in_several_cells(spark):
    r = np.random.default_rng(8)
    x = (r.normal(size=16) * r.uniform(0.1, 9, size=(300, 1))).astype(np.float32)  # equal but for rounding
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cell=5).collect()
    assert {(v.n_links, v.component_id) for v in got} == {(299, 0)}


def test_embeddings_of_several_sizes(spark):
    r = np.random.default_rng(9)
    rows = [(i, r.normal(size=size).tolist()) for i, size in enumerate([8] * 30 + [5] * 20 + [3, 9])]
    rows += [(100 + i, [2.5 * c for c in v]) for i, v in rows[:50]]
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cosine=0.9999, cell=12).collect()
    assert {v.vec_id: (v.n_links, v.component_id) for v in got} == {
        i: (int(i % 100 < 50), i % 100) for i, _ in rows}


def test_site_lines(spark):
    page = "<html><title>t{0}</title><script>x</script><p>Menu</p><p>own <b>text</b> {0}</p></html>"  # made-up pages
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(6)] + [
        (7, "http://B.example:80/", page.format(7)), (8, None, "<p>Menu"), (9, "https://a.example", None)]
    got = {r.page_id: r for r in drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "t0\nown text 0" and got[0].n_dropped == 1
    assert got[7].text == "t7\nMenu\nown text 7" and got[7].host == "b.example"
    assert got[8].text == "Menu" and got[9].text == ""


def test_lines_of_small_sites(spark):
    rows = [(1, "https://a.example/1", "<p>Menu<p>one"), (2, "https://a.example/2", "<p>Menu<p>two"),  # made-up pages
            (3, "https://b.example", "<p>Menu<p>three"), (3, "https://b.example", "<p>Menu<p>three"),
            (4, "https://c.example/1", "<p>Menu<p>four"), (5, "https://c.example/2", "<p>Menu<p>four"),
            (6, "https://d.example", "<p>a" + " \t" * 500_000 + "b<p>\t six \r\n")]
    got = drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in got} == {(1, "one"), (2, "two"), (3, "Menu\nthree"), (4, "Menu\nfour"), (5, "Menu\nfour"),
                                                  (6, "a" + " \t" * 500_000 + "b\nsix")}
    assert drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, url string, html string").where("page_id < 0")).count() == 0


def test_separators_across_blocks_and_files(spark, tmp_path):
    r = np.random.default_rng(6)
    ids = r.integers(0, 6, 500).astype("<u2")
    for k, part in enumerate(np.split(ids, [3, 3, 200, 207])):
        part.tofile(tmp_path / f"{k}.bin")
    ends = np.flatnonzero(ids == 5)
    starts = np.concatenate([[0], ends[:-1] + 1])
    got = count_document_tokens(spark, str(tmp_path), 5, block_tokens=7).orderBy("document").collect()
    assert [tuple(x) for x in got] == [(i + 1, s, e - s + 1) for i, (s, e) in enumerate(zip(starts, ends))]


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    for found in (exact_duplicates(none), simhash_duplicates(none), remove_repeats(none), pack_documents(none, BYTE_BPE),
                  encode_documents(none, BYTE_BPE)):
        assert found.count() == 0
    model = train_language_model(none.withColumn("lang", F.lit("xx")))
    assert identify_languages(docs, model).where("lang_pred <> 'und'").count() == 0
