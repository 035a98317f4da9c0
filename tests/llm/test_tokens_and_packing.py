from __future__ import annotations

import json
import zlib
from collections import Counter
from itertools import accumulate, groupby, product
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from sobremesa.llm import jobs, packing
from sobremesa.llm.token_counts import count_tokens
from sobremesa.llm.tokenizing import Tokenizer, encode_words, resolve_tokenizer_path
from sobremesa.sources import Store
from sobremesa.sources.schemas import create_small_dataframe
from tests.llm.corpora import documents, get_edge_case_texts, generate_text
from tests.outages import inject_failure
from tests.tables import rows

EDGE_CASE_FRAGMENTS = [
    *"   \n\x0b\x1c\x85\xa0.,!'<|>sSJ\u030c\u0338ÉßİΣ7😀",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "endoftext",
]


def make_encoder(name: str):
    tokenizer = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_match_reference_tokenizer(spark, odd_corpus):
    encode = make_encoder("byte_bpe_50k.json")
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in get_edge_case_texts().items()
    ]
    assert rows(jobs.token_counts(spark, odd_corpus)) == [
        (*row, row[2] > 512, False) for row in counts
    ]


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, output):
    def count_with_cache(tokenizer_name, *texts):
        counts_df = count_tokens(
            documents(spark, texts),
            Tokenizer.from_file(tokenizer_name),
            cache,
            normalize=F.trim,
        )
        return [row[2:] for row in rows(counts_df)], cache.read_report("token_counts")[
            "texts_encoded"
        ]

    cache = Store(spark, output)
    assert count_with_cache("byte_bpe_50k.json", "a b", " a b ", None) == (
        [(2, False), (2, False), (0, False)],
        2,
    )
    assert count_with_cache("byte_bpe_50k.json", "", "a b", "1234") == (
        [(0, True), (2, True), (2, False)],
        1,
    )
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    assert count_with_cache("piece_bpe_32k.model", "1234") == (
        [(len(processor.encode("1234")), False)],
        1,
    )


def test_byte_level_fast_path_matches_reference_token_ids():
    rng = Random(3)
    parts = [
        *EDGE_CASE_FRAGMENTS,
        "'ll",
        "\r\n",
        "\x00",
        "\xad",
        "\u180e",
        "\u2028",
        "\u3000",
        "中文",
        "½",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [
        f"a{chr(code)}'s {chr(code)}1"
        for code in range(0, 0x32400, 7)
        if not 0xD800 <= code < 0xE000
    ]
    tokenizer = Tokenizer.from_file("byte_bpe_50k.json")
    expected = list(map(make_encoder("byte_bpe_50k.json"), texts))
    with inject_failure(tokenizers.Tokenizer, "from_buffer"):
        assert tokenizer.load()(texts) == expected


def test_encodes_long_whitespace_run_without_truncation():
    text = "a" + " " * 1_100_000 + "b"
    assert Tokenizer.from_file("byte_bpe_50k.json").load()([text]) == [
        make_encoder("byte_bpe_50k.json")(text)
    ]


@pytest.mark.parametrize(
    ("merges", "added", "changes"),
    [
        pytest.param(["b c", "a bc"], [], {}, id="no added token"),
        pytest.param(
            ["b c", "a b", "ab c"], [], {}, id="a token that its own text does not give"
        ),
        pytest.param(["a b", "b c"], [], {}, id="ids out of order"),
        pytest.param(["b c"], ["<a", "<ab", "<abc"], {}, id="rival added tokens"),
        pytest.param(
            ["b c"],
            [tokenizers.AddedToken("<a", lstrip=True)],
            {},
            id="an added token that strips",
        ),
        pytest.param(
            ["b c"], [], {"normalizer": {"type": "Lowercase"}}, id="a normalizer"
        ),
    ],
)
def test_nonstandard_byte_level_vocabularies_preserve_token_ids(
    tmp_path, merges, added, changes
):
    tokens = [*tokenizers.pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    model = tokenizers.models.BPE(
        {token: n for n, token in enumerate(tokens)},
        [(*pair.split(),) for pair in merges],
    )
    tokenizer = tokenizers.Tokenizer(model)
    path = tmp_path / "made.json"
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    tokenizer.add_tokens(added)
    path.write_text(json.dumps(json.loads(tokenizer.to_str()) | changes))
    texts = ["", "abc", "ABC abcd", "é <abc <ab 😀"]
    assert Tokenizer.from_file(str(path)).load()(texts) == list(
        map(make_encoder(str(path)), texts)
    )


def assert_contiguous_packing(packed_chunks, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the token count per sequence."""
    token_counts = []
    for _, chunks in groupby(
        rows(packed_chunks, "sequence_id", "offset", "length"), itemgetter(0)
    ):
        _, offsets, lengths = zip(*chunks, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        token_counts.append(sum(lengths))
    return token_counts


def test_each_token_belongs_to_exactly_one_chunk(spark, odd_corpus):
    encode = make_encoder("word_bpe_49k.json")
    expected = []
    for doc_id, text in get_edge_case_texts().items():
        ids = np.array([*encode(text), 2], "<u4")
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    packed_chunks = jobs.sequence_packing(spark, odd_corpus).toArrow()
    assert (
        rows(packed_chunks, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        == expected
    )
    assert_contiguous_packing(packed_chunks, 4096)


@pytest.mark.parametrize(
    "parts",
    [[" "], EDGE_CASE_FRAGMENTS, [*EDGE_CASE_FRAGMENTS, "\x7f"]],
    ids=["blank", "tricky", "with the marker"],
)
def test_per_word_encoding_matches_full_text_encoding(parts):
    rng = Random(7)
    encode = Tokenizer.from_file("word_bpe_49k.json").load()
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(5000)]
    ((_, ids),) = encode_words(encode, [pa.record_batch({"text": texts})])
    assert ids.to_arrow().to_pylist() == encode(texts)


def test_realistic_corpus_packs_with_minimal_padding(spark, sample, many_slices):
    token_counts = assert_contiguous_packing(jobs.sequence_packing(spark, sample), 4096)
    assert len(token_counts) <= -(-sum(token_counts) // 4096) + 1


def test_packed_sequences_round_trip_document_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "BROADCAST_SLOTS", 0)
    rng = Random(2)
    encode = make_encoder("byte_bpe_50k.json")
    texts = [generate_text(rng, rng.randint(0, 12)) for _ in range(80)]
    tokenizer = Tokenizer.from_file("byte_bpe_50k.json")
    chunks_df = packing.tokenize_and_split(
        documents(spark, texts), tokenizer, capacity=100, end_id=7
    )
    actual = {}
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(chunks_df, capacity=100), capacity=100
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens]
        actual |= dict(
            zip(
                sequence.doc_ids,
                map(list, np.split(ids, sequence.offsets[1:])),
                strict=True,
            )
        )
    assert actual == {doc_id: [*encode(text), 7] for doc_id, text in enumerate(texts)}


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    chunks = [(n, n, 0, n, np.ones(n, "<u4").tobytes()) for n in (3, 4)]
    packed_df = create_small_dataframe(
        spark,
        chunks,
        "sequence_id long, doc_id long, offset long, length long, ids binary",
    )
    padded = rows(
        packing.assemble_sequences(packed_df, capacity=6, pad_id=9),
        "sequence_id",
        "ids",
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in padded] == [
        [1, 1, 1, 9, 9, 9],
        [1, 1, 1, 1],
    ]


def test_subset_sum_minimizes_unused_capacity():
    rng = Random(5)
    for _ in range(300):
        length_counts, capacity = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 40), 4)
        }, rng.randint(0, 70)
        selected = packing.solve_subset_sum(
            capacity, sorted(length_counts), length_counts
        )
        sums = map(
            sum,
            product(
                *(
                    range(0, length * count + 1, length)
                    for length, count in length_counts.items()
                )
            ),
        )
        assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_packing_plan_stays_compact_for_billions_of_chunks():
    rng = Random(6)
    length_counts = {
        length: rng.randint(1, 10**10) // length for length in range(1, 513)
    }
    planned_counts = Counter()
    plan = list(packing.plan_sequences(length_counts, 512))
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == length_counts and len(plan) < 2 * 512


def test_rejects_invalid_packing_settings(spark):
    tokenizer = Tokenizer.from_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize_and_split(
            documents(spark, []), tokenizer, capacity=8, end_id=0, by_word=True
        )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, 9)], "doc_id long, start long, length long"
            ),
            capacity=8,
        )
