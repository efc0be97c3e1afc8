"""Encode and decode text with a byte-level BPE tokenizer loaded from a ``tokenizer.json``.

Output matches the ``tokenizers`` library with no special tokens added. Each task splits its texts
into chunks at whitespace, pre-tokenises each distinct chunk into words, encodes each distinct word
with :mod:`jamprint.llm.merges`, and reassembles the results by array lookups. No shuffle is needed.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from jamprint.errors import StorageError
from jamprint.llm.arrays import lengths_to_offsets, batch_by_size
from jamprint.llm.merges import MergeTable
from jamprint.llm.texts import bytes_to_texts, map_texts, texts_to_bytes, text_slices

_TOKEN_BATCH_SIZE = 2**20

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE = frozenset(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
# Pre-tokenisation regex for byte-level tokenizers that do not define their own.
_DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Non-combining Latin characters that are stable across Unicode versions.
_LATIN = "\t\n\r" + "".join(map(chr, chain(range(0x20, 0x7F), range(0xA1, 0x250))))
_NON_LATIN_PATTERN = r"[^\t\n\r\x20-\x7E\xA1-\x{24F}]"


class WordSplitter:
    """Normalises text and splits it into words.

    Latin text uses a translation table and a regex. Other text falls back to the ``tokenizers``
    library, whose own Unicode tables define the result.
    """

    def __init__(self, tokenizer_json: str, spec: dict):
        hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._normal_forms = {ord(char): self._normalize(char) for char in _LATIN}
        custom_pattern = _get_pretokenizers(spec)[0].get("pattern", {}).get("Regex")
        self._pattern = regex.compile(custom_pattern or _DEFAULT_PATTERN)

        sample = ["We'll", " two.", "\n\n34", "\t  Five", _LATIN]
        if list(chain(*map(self.split_latin, sample))) != self.split("".join(sample)):
            raise ValueError(
                "the tokenizer's words do not end at white space or follow no pattern"
            )

    def is_latin(self, texts: pa.Array) -> np.ndarray:
        return ~pc.match_substring_regex(texts, _NON_LATIN_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def split_latin(self, text: str) -> list[str]:
        return self._pattern.findall(text.translate(self._normal_forms))

    def split(self, text: str) -> list[str]:
        normalized = self._normalize(text)
        return [
            normalized[slice(*span)]
            for _, span in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _normalize(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text


class Tokenizer:
    """A byte-level BPE tokenizer that splits at whitespace, built from its JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        self._splitter = WordSplitter(tokenizer_json, spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        id_to_token = {
            token_id: token for token, token_id in {**vocab, **self._special}.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], max(id_to_token) + 1
        )

        remapped_codepoints = count(0x100)
        word_suffix = model.get("end_of_word_suffix") or ""
        char_to_byte = {
            chr(byte if byte in _PRINTABLE else next(remapped_codepoints)): byte
            for byte in range(256)
        }
        self._symbols = np.array(
            [
                [vocab[char + suffix] for char in char_to_byte]
                for suffix in ("", word_suffix)
            ]
        )

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = spec["decoder"] and all(
                char in char_to_byte for char in token
            )
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        token_bytes = [
            token_to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if spec["decoder"] else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = texts_to_bytes(texts)
        split_offsets = _find_split_offsets(data, offsets)
        chunks = bytes_to_texts(data, split_offsets).dictionary_encode()
        chunk_words = self._split(chunks.dictionary)
        words = chunk_words.values.dictionary_encode()
        ids_by_chunk = _concat_by_offsets(
            self._encode_words(words.dictionary).take(words.indices),
            chunk_words.offsets,
        )
        ids_by_text = _concat_by_offsets(
            ids_by_chunk.take(chunks.indices), split_offsets.searchsorted(offsets)
        )
        packed, byte_offsets = texts_to_bytes(ids_by_text)
        return pa.ListArray.from_arrays(byte_offsets // 4, packed.view("<i4"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.minimum(flat_ids.view(np.uint32), len(self._spellings) - 1)
        )
        valid_prefix_sums = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_prefix_sums[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks into words. A trailing space unambiguously marks special tokens."""
        fast_path_mask = self._splitter.is_latin(chunks)
        for special_token in self._special:
            fast_path_mask &= ~pc.match_substring(chunks, special_token).to_numpy(
                zero_copy_only=False
            )
        words, offsets = [], [0]
        for chunk, is_fast_path in zip(chunks.to_pylist(), fast_path_mask.tolist()):
            if is_fast_path:
                words += self._splitter.split_latin(chunk)
            else:
                for part in self._special_pattern.split(chunk):
                    words += (
                        [f"{part} "]
                        if part in self._special
                        else self._splitter.split(part)
                    )
            offsets.append(len(words))
        return pa.ListArray.from_arrays(offsets, pa.array(words, pa.large_string()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = texts_to_bytes(words)
        symbols = self._symbols[0, data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._symbols[1, data[last_indices]]
        token_ids, token_offsets = self.merges.encode(symbols, offsets)
        packed = bytes_to_texts(token_ids.astype("<i4"), 4 * token_offsets).view(
            pa.large_binary()
        )
        for special_token, token_id in self._special.items():
            is_special = pc.equal(words, f"{special_token} ")
            packed = pc.if_else(is_special, token_id.to_bytes(4, "little"), packed)
        return packed


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load the tokenizer file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise StorageError(
            f"cannot find the tokenizer {path}; name its folder in TOKENIZER_DIR"
        )
    return Tokenizer(path.read_text("utf-8"))


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, output_col: str = "ids"
) -> DataFrame:
    """Add or replace ``output_col`` with the token ids of the full ``text``.

    Null text yields no ids. A special token that appears in the text is encoded as its own id.
    """
    return docs.withColumn(
        output_col, map_texts(lambda: tokenizer.encode, "array<int>")
    )


def decode_ids(
    encoded_df: DataFrame, tokenizer: Tokenizer, output_col: str = "decoded"
) -> DataFrame:
    """Add or replace ``output_col`` with the decoded ``ids``, or an empty string if they are null.

    Special tokens are kept. If the tokenizer has no decoder, tokens are joined with spaces.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            row_slices = batch_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), _TOKEN_BATCH_SIZE
            )
            yield pa.concat_arrays(
                [tokenizer.decode(ids[row_slice]) for row_slice in row_slices]
            )

    return encoded_df.withColumn(output_col, decode(col("ids").try_cast("array<int>")))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single pass, which uses far less memory than two separate steps.

    Returns:
        One row per input row with ``doc_id``, ``packed_ids`` (little-endian 32-bit integers, as
        stored in training files) and the ``decoded`` text. The last two are empty for null text.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids = tokenizer.encode(batch["text"][row_slice])
                packed = bytes_to_texts(
                    ids.values.to_numpy(), 4 * ids.offsets.to_numpy()
                )
                columns = [
                    batch["doc_id"][row_slice],
                    packed.cast(pa.binary()),
                    tokenizer.decode(ids),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "packed_ids", "decoded"]
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, packed_ids BINARY, decoded STRING"
    return docs.select("doc_id", "text").mapInArrow(encode_and_decode, schema)


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split points that preserve tokenisation: text boundaries and whitespace after a word."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    # Only ASCII above 0x20 and two-byte characters from U+00C0 are guaranteed non-whitespace.
    ends_word = (data > 0x20) & (data < 0x80)
    ends_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word[:-1] & is_space[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_by_offsets(parts: pa.Array, offsets: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of consecutive ``offsets``."""
    data, byte_offsets = texts_to_bytes(parts)
    return bytes_to_texts(data, byte_offsets[offsets]).view(pa.large_binary())


def _get_pretokenizers(spec: dict) -> list[dict]:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _validate_tokenizer_spec(spec: dict) -> None:
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
        if regex.search(r"\s", token["content"]) or (
            token["normalized"] and spec["normalizer"]
        ):
            unsupported.append(f"the added token {token['content']!r}")
    if (
        "merges" not in spec["model"]
        or _get_pretokenizers(spec)[-1].get("type") != "ByteLevel"
    ):
        unsupported.append("a model other than byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
