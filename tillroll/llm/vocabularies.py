"""Load pretrained tokenizers from a file that every executor can read."""

import base64
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillroll.llm.files import open_file

# Pre-tokenization regex used by GPT-2 style byte-level BPE vocabularies.
_BYTE_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """Converts between text and token ids. Special-token strings are encoded as plain text."""

    encode: Callable[[str], np.ndarray | list[int]]
    decode: Callable[[list[int]], str]
    end_id: int
    id_count: int


def load_tokenizer(path: str) -> Tokenizer:
    """Load a `.tiktoken` ranks file, a Hugging Face `.json` or a SentencePiece `.model`.

    Only the library for the given format needs to be installed.
    """
    loaders = {
        "tiktoken": _load_tiktoken,
        "json": _load_huggingface,
        "model": _load_sentencepiece,
    }
    extension = path.rpartition(".")[2]
    if extension not in loaders:
        raise ValueError(f"{path} is no .tiktoken, .json or .model file")
    with open_file(path) as source:
        return loaders[extension](source.read())


def _load_tiktoken(content: bytes) -> Tokenizer:
    import tiktoken

    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    end_id = max(ranks.values()) + 1
    model = tiktoken.Encoding(
        "", pat_str=_BYTE_BPE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer(model.encode_ordinary, model.decode, end_id, end_id + 1)


def _load_huggingface(content: bytes) -> Tokenizer:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    end_id = model.get_vocab().get("<|endoftext|>", model.get_vocab_size())
    return Tokenizer(
        lambda text: model.encode(text, add_special_tokens=False).ids,
        model.decode,
        end_id,
        max(model.get_vocab_size(), end_id + 1),
    )


def _load_sentencepiece(content: bytes) -> Tokenizer:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    end_id = model.eos_id() if model.eos_id() >= 0 else model.vocab_size()
    return Tokenizer(
        model.encode, model.decode, end_id, max(model.vocab_size(), end_id + 1)
    )
