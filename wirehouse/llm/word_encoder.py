"""Text encoding with the `tokenizers` library, using a cache to avoid re-encoding words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from wirehouse.llm import ragged

MAX_REMEMBERED_BYTES = 16 << 20

_WORDS_PER_CALL = 500
_END_OF_LATIN = 0x250
_PUNCTUATION_AFTER_LETTER = r"([A-Za-z])([.,;:!?])"
# If word-by-word and full-text encoding agree on this text, assume they agree on all texts.
_PROBE_TEXT = " It's 12\tor\n\n(more)  Words, a.b; c: d!? e?\r\n\v\f! "


def _build_latin_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters that never cause a pre-token split to their normalized model input."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return [
            pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    letters = (chr(code) for code in range(_END_OF_LATIN) if chr(code).isalpha())
    plain_letters = "".join(
        letter for letter in letters if len(pre_tokenize(f"a{letter}a")) == 1
    )
    letter_map = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in plain_letters
    }
    return (
        letter_map
        if pre_tokenize(plain_letters) == [plain_letters.translate(letter_map)]
        else {}
    )


class WordEncoder:
    """Produces the same ids as `tokenizers` without special tokens, several times faster on prose.

    The fast path requires a tokenizer that drops whitespace and splits words from trailing
    punctuation. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _build_latin_letter_map(self._tokenizer)
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self.goes_by_word = probe_ids.tolist() == self._encode(_PROBE_TEXT).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self.goes_by_word:
            return self._encode_by_word(texts)
        ids_per_text = [
            np.array(self._encode(text).ids, np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), ragged.lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def split_punctuation_and_encode(words: pa.Array) -> pa.ListArray:
            separated = pc.replace_substring_regex(
                words, _PUNCTUATION_AFTER_LETTER, r"\1 \2"
            )
            return _encode_by_distinct_words(separated, self._look_up)

        return ragged.from_lists(
            _encode_by_distinct_words(texts, split_punctuation_and_encode)
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses. Words must be distinct."""
        hit_indices, hit_ids = [], []
        if self._remembered:
            # It is cheaper to hash the few input words and probe with the many cached words.
            cached_words, cached_ids = map(
                pa.chunked_array, zip(*self._remembered, strict=True)
            )
            matches = pc.index_in(cached_words, words)
            hit_indices = [matches.drop_null().to_numpy()]
            hit_ids = cached_ids.filter(matches.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_plain = self._is_plain(words.take(miss_indices))
        plain_words = words.take(miss_indices[is_plain])
        other_words = words.take(miss_indices[~is_plain])
        batches = (
            other_words[start:][:_WORDS_PER_CALL]
            for start in range(0, len(other_words), _WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays(
            [self._encode_plain(plain_words), *map(self._encode_together, batches)]
        )
        miss_indices = np.append(miss_indices[is_plain], miss_indices[~is_plain])
        # Frequent words tend to appear early, so a full cache stops growing instead of evicting.
        cache_bytes = sum(array.nbytes for entry in self._remembered for array in entry)
        if len(miss_indices) and cache_bytes < MAX_REMEMBERED_BYTES:
            self._remembered.append((words.take(miss_indices), new_ids))
        return pa.concat_arrays([*hit_ids, new_ids]).take(
            np.argsort(np.concatenate([*hit_indices, miss_indices]))
        )

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        remainder = pc.utf8_ltrim(words, "".join(map(chr, self._spellings)))
        return np.asarray(pc.and_(pc.equal(remainder, ""), pc.not_equal(words, "")))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        normalized_words = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split()
        )
        ids = ([token.id for token in tokenize(word)] for word in normalized_words)
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        # Call overhead matches the cost of encoding a word, so batch words and split ids by offset.
        encoding = self._encode(" ".join(words.to_numpy(zero_copy_only=False)))
        token_starts = [start for start, _ in encoding.offsets]
        word_starts = ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids = np.array(encoding.ids, np.uint32)
        return ragged.to_lists(ids, np.searchsorted(token_starts, word_starts))


def _encode_by_distinct_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Return each text's token ids, passing each distinct word to `encode_words` only once."""
    words_per_text = pc.ascii_split_whitespace(texts)
    words = words_per_text.flatten().dictionary_encode()
    ids, offsets = ragged.from_lists(encode_words(words.dictionary).take(words.indices))
    return ragged.to_lists(ids, offsets[words_per_text.offsets])
