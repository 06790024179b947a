import numpy as np
import pytest

from fairline.llm.token_files import count_tokens

EOS_TOKEN_ID = 513


def brute_force_document_spans(tokens: list[int]) -> list[tuple]:
    spans, start = [], 0
    for pos, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            spans.append((len(spans), start, pos - start, True))
            start = pos + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    "token_type, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 4096)]
)
def test_counts_match_sequential_scan_for_any_block_size(
    spark, tmp_path, token_type, block_tokens
):
    tokens_by_file = {
        "random": np.random.default_rng(0).choice([EOS_TOKEN_ID, 1, 2, 3], 90).tolist(),
        "empty": [],
        "only separators": [EOS_TOKEN_ID] * 14,
        "never ends": [5] * 50,
        "long": [EOS_TOKEN_ID, *[6] * 61, EOS_TOKEN_ID],
        "copy": [EOS_TOKEN_ID, *[6] * 61, EOS_TOKEN_ID],
        # Encoded as little-endian uint16, these IDs contain the EOS token's bytes at an odd offset.
        "misaligned": [256, 2, EOS_TOKEN_ID],
    }
    for name, tokens in tokens_by_file.items():
        trailing_byte = b"\x01" * (name == "long")
        (tmp_path / name).write_bytes(
            np.array(tokens, token_type).tobytes() + trailing_byte
        )
    rows = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, token_type, block_tokens
    ).collect()
    actual = [(row.file.rpartition("/")[2], *row[1:]) for row in rows]
    expected = [
        (name, *span)
        for name, tokens in tokens_by_file.items()
        for span in brute_force_document_spans(tokens)
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []


def test_rejects_eos_token_out_of_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(spark, str(tmp_path), 70_000)
