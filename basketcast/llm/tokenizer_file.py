"""Read a byte-level BPE vocabulary from a JSON file of the ``tokenizers`` library."""

import json
import pathlib

# Bytes that the file encodes as the code point of the same value. The rest are remapped in order, starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_tokenizer_ranks(path: str) -> dict[bytes, int]:
    """Read the vocabulary as ranks for ``bpe.encode``, which then produces the same ids as ``tokenizers``, but faster.

    Special tokens are excluded, so they are encoded as ordinary text. Raises ``ValueError`` if the file configures
    anything other than plain byte-level BPE, or if its token ids are not in merge order.
    """
    tokenizer = json.loads(pathlib.Path(path).read_bytes())
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in pairs]
    if merged_ids != sorted(set(merged_ids)) or len(merged_ids) + 256 != len(
        model["vocab"]
    ):
        raise ValueError(
            f"{path} does not number its tokens in the order of their merges"
        )

    remapped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }
