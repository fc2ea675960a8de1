"""Fast token ids of whole texts, with the tokenizers library.

Web text repeats its words, and many tokenizers treat the stretches between white space
independently. For these, ``TextTokenizer`` encodes each new stretch once and joins the
remembered ids; all other texts and tokenizers take the library's plain path. Both give the
same ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

# The normalisation under which stretches are independent, and lower case of Latin-1
# text is the same in Python.
SEPARABLE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"}]}
# The split that keeps letters together, and punctuation after them apart.
SPLIT = {"type": "Split", "pattern": {
    "Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True}
PUNCTUATION = ".,!?;:"
# Python splits at these four control characters, the tokenizer doesn't.
NO_SPACE = "\x1c\x1d\x1e\x1f"
REMEMBERED = 1_000_000


def _is_latin(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _without_cache(model: dict) -> BPE:
    """The same model, but for words that are all new: remembering them would only take time."""
    merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
    options = {name: value for name, value in model.items()
               if name not in ("type", "vocab", "merges") and value is not None}
    return BPE(vocab=model["vocab"], merges=merges, cache_capacity=0, **options)


class TextTokenizer:
    """``encode(texts)`` gives each text's ids as unsigned 32-bit integers in bytes."""

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.apart = [*NO_SPACE, *(token["content"] for token in parts["added_tokens"])]
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        suffix = parts["model"].get("end_of_word_suffix")
        self.separable = parts["normalizer"] == SEPARABLE and steps[:1] == [SPLIT] and bool(suffix)
        if self.separable:
            self.lower = Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))
            unsplit = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *steps[1:]]}
            self.letters = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": unsplit}))
            self.letters.model = _without_cache(parts["model"])
            vocabulary = parts["model"]["vocab"]
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        # Words in use, and those that were before ``known`` was last full.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end

    def _learn_any(self, tokenizer: Tokenizer, words: list[str]) -> None:
        if words:
            given = [word.lower() for word in words] if tokenizer is self.lower else words
            encoding = tokenizer.encode(given, is_pretokenized=True, add_special_tokens=False)
            self._remember(words, np.array(encoding.ids, dtype=np.uint32), np.searchsorted(
                np.array(encoding.word_ids, dtype=np.int64), np.arange(1, len(words) + 1)))

    def _learn_letters(self, tokenizer: Tokenizer, words: list[str]) -> None:
        """Learn words that the tokenizer doesn't split, in one text: each has one last token."""
        if words:
            text = " ".join(words)
            encoding, = tokenizer.encode_batch_fast(
                [text.lower() if tokenizer is self.letters else text], add_special_tokens=False)
            ids = np.array(encoding.ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                self._remember(words, ids, ends)
            else:  # Every word has a last token, so one was split after all.
                self._learn_any(self.whole, words)

    def _learn(self, words: list[str]) -> None:
        letters, latin, other_letters, other, ended = set(), set(), [], [], []
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if not _is_latin(word):
                (other_letters if word.isalpha() else other).append(word)
            elif not stem.isalpha():
                latin.add(word)
            elif stem == word:
                letters.add(word)
            else:
                letters.add(stem)
                latin.add(word[len(stem):])
                ended.append((word, stem, word[len(stem):]))
        self._learn_letters(self.letters, [word for word in letters if word not in self.known])
        self._learn_any(self.lower, [word for word in latin if word not in self.known])
        self._learn_letters(self.whole, other_letters)
        self._learn_any(self.whole, other)
        for word, stem, end in ended:
            self.known[word] = self.known[stem] + self.known[end]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of these different words."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        ids = list(map(self.known.get, words))
        missing = [i for i, own in enumerate(ids) if own is None]
        again = {word: self.earlier[word] for word in (words[i] for i in missing) if word in self.earlier}
        self.known.update(again)
        self._learn([words[i] for i in missing if words[i] not in again])
        for i in missing:
            ids[i] = self.known[words[i]]
        return ids

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        lower = [text.lower() if _is_latin(text) else text for text in texts]
        words = pc.utf8_split_whitespace(pa.array(lower, pa.large_string()))
        places = words.flatten().dictionary_encode()
        ids, place = self._ids(places.dictionary.to_numpy(zero_copy_only=False).tolist()), places.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        # Copy the ids of each place's word to where the words before it end.
        n = sizes[place]
        ends = np.concatenate([[0], np.cumsum(n)])
        shift = (np.cumsum(sizes) - sizes)[place] - ends[:-1]
        joined = np.frombuffer(b"".join(ids), dtype="<u4")[np.arange(ends[-1]) + np.repeat(shift, n)].tobytes()
        edges = (ends[words.offsets.to_numpy()] * 4).tolist()
        return [joined[start:end] for start, end in zip(edges[:-1], edges[1:], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        by_words = [self.separable and not any(part in text for part in self.apart) for text in texts]
        found = iter(self._encode_words([text for text, own in zip(texts, by_words, strict=True) if own]))
        return [next(found) if own else
                np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
                for text, own in zip(texts, by_words, strict=True)]


@lru_cache(maxsize=2)
def text_tokenizer(definition: str) -> TextTokenizer:
    """The tokenizer of this definition (a tokenizers JSON), one for each Python worker."""
    return TextTokenizer(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
