"""Batch document encoding using a Hugging Face `tokenizers` tokenizer file."""

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.batches import (
    ID_LIST_TYPE,
    TokenCache,
    build_split_table,
    split_texts,
    serialize_ids,
)

# Pre-tokenizers that split text into letter runs, single digits and runs of other symbols.
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Normalizers that process each word independently of its context.
_WORD_LEVEL_NORMALIZERS = [
    None,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# For matching words, the steps above at most strip whitespace, lowercase A-Z and byte-level encode.
_PLAIN_WORD_PATTERN = r"\A[ \n]*[A-Za-zß-öø-ÿ]+\z"
_WORDS_PER_CALL = 2_048


class DocumentEncoder:
    """Encodes each text as token IDs followed by `end_id`, adding no other special tokens.

    If the tokenizer is known to process words independently, each distinct word is encoded once
    and cached, which produces the same IDs several times faster. Plain words skip the pipeline and
    go directly to the tokenizer's model. Other tokenizers fall back to encoding whole texts.
    If `specials_as_text` is true, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, specials_as_text: bool = False
    ):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        self._cuts = _get_word_boundaries(json.loads(self._definition))
        self._lexicon = TokenCache()
        self._tokenizer = self._load()
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_bytes = 2 if max_token_id < 1 << 16 else 4
        self._end = end_id.to_bytes(self.id_bytes, "little")

    def __getstate__(self) -> dict:
        """Exclude the tokenizer, since pickling it loses the `encode_special_tokens` setting."""
        return {**vars(self), "_tokenizer": None}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._tokenizer = self._load()

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs as little-endian unsigned integers of width `id_bytes`.

        Nulls are treated as empty strings.
        """
        if self._cuts is None:
            full_texts = texts.fill_null("").to_pylist()
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in full_texts
            )
            token_ids = pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
        else:
            words = split_texts(texts, self._cuts)
            token_ids = words.spell_out(
                self._lexicon.look_up(words.distinct, self._encode_words)
            )
        return [
            serialized + self._end
            for serialized in serialize_ids(token_ids, f"<u{self.id_bytes}")
        ]

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        word_array = pa.array(words, pa.string())
        is_plain = pc.match_substring_regex(word_array, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words, other_words = (
            word_array.filter(mask).to_pylist() for mask in (is_plain, ~is_plain)
        )
        token_ids = pa.concat_arrays(
            [self._by_model(plain_words), self._by_all_steps(other_words)]
        )
        return token_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _by_model(self, words: list[str]) -> pa.ListArray:
        normalizer = self._tokenizer.normalizer
        tokenize = self._tokenizer.model.tokenize
        joined = "!".join(map(str.lstrip, words))
        if normalizer is not None and normalizer.normalize_str("A") == "a":
            joined = joined.lower()
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        translation_table = {
            ord(char): byte_level.pre_tokenize_str(char)[0][0] for char in set(joined)
        }
        byte_level_words = (
            joined.translate(translation_table).split("!") if words else []
        )
        return pa.array(
            [[token.id for token in tokenize(word)] for word in byte_level_words],
            ID_LIST_TYPE,
        )

    def _by_all_steps(self, words: list[str]) -> pa.ListArray:
        id_chunks = [pa.array([], ID_LIST_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            id_chunks.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
            )
        return pa.concat_arrays(id_chunks)


def _get_word_boundaries(tokenizer_config: dict) -> np.ndarray | None:
    """Return a lookup table of split points that preserve token IDs, or None if unknown."""
    normalizer = tokenizer_config.get("normalizer")
    normalizers = (normalizer or {}).get("normalizers", [normalizer])
    added_tokens = tokenizer_config.get("added_tokens", [])
    if (
        (tokenizer_config.get("pre_tokenizer") or {}).get("pretokenizers")
        != _WORD_PRE_TOKENIZERS
        or any(step not in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        or any(token["single_word"] or token["normalized"] for token in added_tokens)
        or any(
            not set(token["content"]) & set(string.punctuation)
            for token in added_tokens
        )
    ):
        return None
    reserved_chars = set("".join(token["content"] for token in added_tokens))
    whitespace = "".join(set(string.whitespace) - reserved_chars)
    punctuation = "".join(set(string.punctuation) - reserved_chars)
    visible_chars = string.ascii_letters + string.digits + string.punctuation
    split_table = build_split_table(
        (visible_chars, whitespace), (string.ascii_letters, punctuation)
    )
    # Also split on whitespace that follows a non-ASCII character.
    split_table.reshape(256, 256)[128:, list(whitespace.encode())] = True
    return split_table
