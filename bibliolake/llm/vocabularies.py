"""Load tokenizer files in the ``tokenizers`` and ``sentencepiece`` formats."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

from bibliolake.llm.words import WordwiseEncoder

# The (normalizer, pre-tokenizer) pairs for which `WordwiseEncoder` is known to be exact.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDWISE_PIPELINES = (
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {
                        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                    },
                    "behavior": "Removed",
                    "invert": True,
                },
                {**_BYTE_LEVEL, "use_regex": False},
            ],
        },
    ),
)

_TEXTS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class FileTokenizer:
    """A ``.json`` or ``.model`` tokenizer that adds no special tokens and never pads or truncates.

    The file is read on the driver and serialised with this object, so all executors use the exact
    bytes identified by `version`. Special-token strings in the input get the library's default
    handling.
    """

    def __init__(self, path: str):
        self._library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        self._content = Path(path).read_bytes()

    @property
    def version(self) -> str:
        """A SHA-256 digest of the file contents and the tokenizer library's name and version."""
        library_version = f"{self._library} {version(self._library)}\n"
        return hashlib.sha256(library_version.encode() + self._content).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        return self._encoder(texts)

    def count(self, texts: pa.Array) -> pa.Int32Array:
        return self.encode(texts).value_lengths()

    def __getstate__(self) -> dict:
        """Pickle only the library name and file contents; each executor builds its own caches."""
        return {"_library": self._library, "_content": self._content}

    @cached_property
    def _encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        ids_type = pa.list_(pa.int32())
        if self._library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda texts: pa.array(
                map(model.encode, texts.to_pylist()), ids_type
            )

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode_all(texts: list[str]) -> Iterator[list[int]]:
            for start in range(0, len(texts), _TEXTS_PER_CALL):
                batch = texts[start : start + _TEXTS_PER_CALL]
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                ):
                    yield encoding.ids

        split_chars = _get_safe_split_punctuation(json.loads(self._content))
        if split_chars is None:
            return lambda texts: pa.array(encode_all(texts.to_pylist()), ids_type)
        return WordwiseEncoder(encode_all, split_chars)


def _get_safe_split_punctuation(config: dict) -> str | None:
    """Return the punctuation that text can safely be split before, or None if no split is safe."""
    added_tokens = config["added_tokens"]
    reserved_chars = set("".join(token["content"] for token in added_tokens))
    is_context_sensitive = any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    )
    is_supported = (
        config["normalizer"],
        config["pre_tokenizer"],
    ) in _WORDWISE_PIPELINES
    if (
        not is_supported
        or is_context_sensitive
        or reserved_chars & set(string.whitespace)
    ):
        return None
    return "".join(char for char in string.punctuation if char not in reserved_chars)
