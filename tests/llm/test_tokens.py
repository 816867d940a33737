"""Token ids, their files, packing and the language model, against the libraries and brute force."""

import math
import tempfile
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vaultline.llm import token_files
from vaultline.llm.id_coder import decode_blocks, encode_blocks, frequencies
from vaultline.llm.language_model import score_texts
from vaultline.llm.packing import bucket_bounds, pack
from vaultline.llm.pieces import CharacterMap, PieceEncoder, encode_pieces, piece_digests
from vaultline.llm.token_files import pack_ids, round_trip, unpack_ids
from vaultline.llm.token_ids import WordTokens, tokenizer_file

TEXTS = [None, "", " ", "  two  spaces ", "Plain words, and more.", "line\nbreaks\n\n\tand tabs", "日本語 テキスト 🎉x",
         "a<|endoftext|>b <s> </s>", "É́ x́ ́y ΑΣ İ ｱﾞ", "▁a ▁▁ b", "don't I'LL 1234", "tail" * 3000, "the the of the cat"]


@pytest.fixture
def docs(spark):
    rows = [(10 * i, t, 5) for i, t in enumerate(TEXTS)] + [(40, TEXTS[4], 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_word_tokens_equal_the_library():
    model = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_buffer(model)
    for text, ids in zip(TEXTS, WordTokens(model).of([(t or "").encode() for t in TEXTS])):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_pieces_equal_the_library_and_cover_the_source(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    for r in encode_pieces(docs).collect():
        text = TEXTS[r.doc_id // 10] or ""
        assert r.ids == library.encode(text)
        assert r.starts == [0, *r.ends][: len(r.ends)] and (r.ends or [0])[-1] == len(text.encode())
    assert all(r.covered_bytes == len((TEXTS[r.doc_id // 10] or "").encode()) for r in piece_digests(docs).collect())
    assert piece_digests(docs.limit(0)).count() == 0


def test_word_by_word_equals_whole_text():
    encoder = PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    for text in filter(None, TEXTS):
        for a, b in zip(encoder.encode([text.encode()])[0], encoder._whole(text.encode())):
            assert a.tolist() == b.tolist()


def test_random_texts_equal_the_library():
    model = tokenizer_file("piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    rng = np.random.default_rng(11)
    signs = ["▁", " ", "  ", "a", "x", "y", "the", ".", "\n", "\t", "é", "日本", "🎉", "<s>", "\0", "▁▁"]
    texts = ["".join(signs[k] for k in rng.integers(0, len(signs), rng.integers(1, 9))) for _ in range(20_000)]
    for text, (ids, starts, ends) in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert ids.tolist() == library.encode(text)
        assert ends[-1] == len(text.encode()) and starts.tolist() == [0, *ends[:-1]]


def test_character_map_equals_the_library():
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto())
    rules = CharacterMap(spec.normalizer_spec.precompiled_charsmap)
    for text in ("ｱｲｳ ①② ﬁ é ｶﾞ", "㍿ Ⅷ½", *filter(None, TEXTS)):
        own = b"".join(data for data, _, _ in rules.steps(text.encode())).decode()
        assert own.replace("▁", " ").split() == normalizer.normalize(text).replace("▁", " ").split()


@pytest.mark.parametrize("n, kinds, block", [(1, 1, 1), (5, 1, 4), (1000, 3, 64), (4097, 60000, 256), (777, 2, 777)])
def test_range_coder_round_trip(n, kinds, block):
    ids = np.random.default_rng(n).integers(0, kinds, n)
    _, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    freq = frequencies(counts)
    words, used = encode_blocks(place, freq, block)
    assert np.array_equal(decode_blocks(words, used, freq, block, n), place)


def test_damaged_file_is_noticed():
    ids = (np.random.default_rng(1).zipf(1.4, 5000) % 900).astype(np.uint32)
    data = bytearray(b"".join(pack_ids(ids, np.array([5000]), np.array([1]))))
    assert np.array_equal(next(unpack_ids(memoryview(data)))[0], ids)
    data[-2000] ^= 1
    with pytest.raises(ValueError):
        list(unpack_ids(memoryview(data)))


def test_mixing_beats_frequencies_alone():
    rng = np.random.default_rng(5)
    phrases = [rng.integers(0, 5000, 12) for _ in range(300)]
    ids = np.concatenate([phrases[k] for k in rng.zipf(1.3, 8000) % 300])
    _, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    words, _ = encode_blocks(place, frequencies(counts), 4096)
    by_frequency = -(counts * np.log2(counts / len(ids))).sum()
    assert 16 * len(words) < 0.7 * by_frequency


def test_a_large_file_takes_little_memory(spark, monkeypatch):
    """Every segment is coded and freed before the next one."""
    taken = []
    monkeypatch.setattr(token_files, "SEGMENT", 20_000)
    packed = token_files.pack_ids
    monkeypatch.setattr(token_files, "pack_ids", lambda ids, *rest: taken.append(len(ids)) or packed(ids, *rest))
    docs = [(i, " ".join(f"word{i * k % 97}" for k in range(200))) for i in range(900)]
    files, written = [], token_files.new_file
    monkeypatch.setattr(token_files, "new_file", lambda *a: files.append(written(*a)) or files[-1])
    rows = pa.record_batch([pa.array([d[0] for d in docs]), pa.array([d[1].encode() for d in docs])], names=["id", "text"])
    folder = tempfile.mkdtemp(prefix="run-")
    writer = token_files.file_writer(folder, tokenizer_file("word_bpe_49k.json"), 2)
    [out] = list(writer(iter([rows.slice(i, 150) for i in range(0, 900, 150)])))
    assert len(taken) > 10 and max(taken) < 80_000 and sum(taken) == out["n_tokens"][0].as_py()
    found = list(unpack_ids(memoryview(open(files[0][1], "rb").read())))
    assert np.concatenate([keys for _, _, keys in found]).tolist() == list(range(900))


def test_token_files_round_trip(docs):
    library = Tokenizer.from_buffer(tokenizer_file("word_bpe_49k.json"))
    got = sorted(round_trip(docs).collect(), key=lambda r: r.start)
    at = 0
    assert len(got) == docs.count() and [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    for r in got:
        ids = np.array(library.encode(TEXTS[r.doc_id // 10] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert round_trip(docs.limit(0)).count() == 0


def test_bucket_bounds_are_the_best():
    rng = np.random.default_rng(0)
    for _ in range(100):
        lengths = sorted(int(x) for x in rng.choice(60, rng.integers(1, 8), replace=False) + 1)
        counts, buckets = [int(x) for x in rng.integers(1, 20, len(lengths))], int(rng.integers(1, 5))

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

        found = bucket_bounds(lengths, counts, buckets)
        every = [[*few, lengths[-1]] for k in range(min(buckets, len(lengths))) for few in combinations(lengths[:-1], k)]
        assert len(found) <= buckets and padding(found) == min(map(padding, every))


def test_batches_hold_every_row_within_budget(docs):
    got = pack(docs, buckets=3, token_budget=64).collect()
    assert len(got) == docs.count()
    batches = {}
    for r in got:
        assert r.n_tokens <= r.bucket
        batches.setdefault((r.bucket, r.batch), []).append(r.position)
    for (bucket, _), positions in batches.items():
        assert sorted(positions) == list(range(len(positions))) and (bucket * len(positions) <= 64 or len(positions) == 1)
    assert pack(docs.limit(0)).count() == 0


def test_language_model_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    words = [f"W{i}" for i in range(40)]
    rows = [(i, " ".join(words[int(k) % 40] for k in rng.zipf(1.5, 30))) for i in range(60)]
    rows += [(60, None), (61, "unseen Words w1"), (62, "w1 \x0b w2 w1\xa0w2")]
    held = {i for i, _ in rows if i % 5 == 1}
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t in rows}
    pairs = Counter(p for i, w in tokens.items() if i not in held for p in zip(["start", *w], w))
    count, follows = Counter(), Counter(w for _, w in pairs)
    for (_, w), n in pairs.items():
        count[w] += n
    total, v = sum(count.values()), len(count)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        own = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return [0, *(d if 0 < d < k else 0.5 for k, d in zip((1, 2, 3), own))]

    high, low = discounts(pairs.values()), discounts(follows.values())
    spread = sum(low[min(n, 3)] for n in follows.values())

    def chance(context, word):
        rest = (follows[word] - low[min(follows[word], 3)] + spread / (v + 1)) / len(pairs)
        after = [n for (c, _), n in pairs.items() if c == context]
        if not after:
            return rest
        n = pairs[context, word]
        return (n - high[min(n, 3)] + sum(high[min(k, 3)] for k in after) * rest) / sum(after)

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in score_texts(docs, held_out=docs.doc_id % 5 == 1).collect():
        w = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(w), total)
        assert r.n_known == sum(count[x] > 0 for x in w)
        assert r.base_score == pytest.approx(sum(math.log10((count[x] + 0.1) / (total + 0.1 * (v + 1))) for x in w))
        assert r.score == pytest.approx(sum(math.log10(chance(c, x)) for c, x in zip(["start", *w], w)), rel=1e-5)
    assert score_texts(docs.limit(0)).count() == 0


def test_number_of_shards_does_not_change_the_language_model(spark, monkeypatch):
    # Made-up words; with 26 shards, a shard would begin amid the pairs that start with w1171957.
    texts = [" ".join(f"w1171957 x{(i * k) % 50}" for k in range(1, 20)) for i in range(40)]
    size = -(-sum(map(len, texts)) // 26) * 26
    texts[0] += " " * (size - sum(map(len, texts)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for shards in (1, 26):
        monkeypatch.setattr("vaultline.llm.language_model.SHARD_BYTES", size // shards)
        found.append([r.score for r in score_texts(docs).orderBy("doc_id").collect()])
    assert found[1] == pytest.approx(found[0])
