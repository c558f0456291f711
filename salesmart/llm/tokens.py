"""Token ids of whole texts, with the ids of words kept between texts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmart.llm.batches import split_words, to_list

WORDS_KEPT = 1_000_000
WORDS_AT_ONCE = 256
# Latin letters that compose and lower-case alike everywhere, which leaves out the dotted capital I, and marks behind them.
LETTERS_AND_MARKS = (
    "^(?P<letters>[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)" + f"(?P<marks>[{re.escape(punctuation)}]*)$"
)
ID = np.dtype("<u4")


class WordEncoder(dict):
    """Encodes texts with a lower-casing tokenizer that never joins what white space parts.

    The ids of a text are then those of its words, strung together.  Word ids are kept
    (as little-endian unsigned 32-bit bytes) while there is room for them, so that a
    corpus costs little more than its distinct words.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        parted = [*self._plain("ab"), *self._plain("cd")]
        if self._plain("Ab \n cD").tolist() != parted:
            raise ValueError("the tokenizer must ignore case and split texts at white space")
        if any(self._plain(f"ab{mark}").tolist() != [*self._plain("ab"), *self._plain(mark)] for mark in punctuation):
            raise ValueError("the tokenizer must part words from the marks behind them")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        bare = json.loads(tokenizer_json) | {"normalizer": None, "added_tokens": [], "post_processor": None}
        bare["pre_tokenizer"] = {
            "type": "Sequence",
            "pretokenizers": [
                {"type": "WhitespaceSplit"},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
            ],
        }
        self.merges = Tokenizer.from_str(json.dumps(bare))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        suffix = bare["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("the tokenizer must mark the ends of words")
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        bounds, words, numbers = split_words(texts)
        encoded = self._encode_words(words)
        ids = np.frombuffer(b"".join(encoded), dtype=ID)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID.itemsize
        # Where each word's ids begin among those of the distinct words, and in the texts.
        own, ends = (np.cumsum(sizes) - sizes)[numbers], np.append(0, np.cumsum(sizes[numbers]))
        strung = ids[np.repeat(own - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
        special = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            special |= pc.match_substring(pc.fill_null(texts, ""), token, ignore_case=True).to_numpy(zero_copy_only=False)
        for row, (start, end) in enumerate(pairwise(ends[bounds].tolist())):
            yield self._plain(texts[row].as_py()).tobytes() if special[row] else strung[start:end].tobytes()

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        """The ids of distinct words: those of their letters and of the marks behind, or of the whole."""
        if len(self) > WORDS_KEPT:
            self.clear()
        parts = pc.extract_regex(words, LETTERS_AND_MARKS)
        letters, marks = parts.field("letters"), parts.field("marks")
        plain = parts.is_valid()
        self._learn_letters([stem for stem in to_list(letters.filter(plain).unique()) if stem not in self])
        others = pa.concat_arrays([words.filter(pc.invert(plain)), marks.filter(plain).unique()])
        self._learn([word for word in to_list(others) if word not in self])
        stems, ends = to_list(pc.if_else(plain, letters, words)), to_list(pc.if_else(plain, marks, ""))
        return [self[stem] + self[end] if end else self[stem] for stem, end in zip(stems, ends, strict=True)]

    def _learn_letters(self, words: list[str]) -> None:
        """Adds the ids of words of plain Latin letters by the tokenizer's bare merge rules.

        In lower case they pass the tokenizer's clean-up unchanged and form one word each, so
        many of them are merged in one call.
        """
        groups = [words[start : start + WORDS_AT_ONCE] for start in range(0, len(words), WORDS_AT_ONCE)]
        merged = self.merges.encode_batch_fast([" ".join(group).lower() for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, merged, strict=True):
            ids = np.array(encoding.ids, dtype=ID)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID.itemsize).tolist()
            raw = ids.tobytes()
            self.update(zip(group, [raw[start:end] for start, end in pairwise([0, *ends])], strict=True))

    def _learn(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        for word, encoding in zip(words, encoded, strict=True):
            self[word] = np.array(encoding.ids, dtype=ID).tobytes()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder; Spark already runs a process on every core, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)
