"""Ids learnt word by word equal the tokenizer's own."""

from __future__ import annotations

import os
import time
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from soundfield.llm import packing
from soundfield.llm.packing import WordTokens

DEFINITION = Path(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").read_text()


@pytest.mark.parametrize("text", ["YENİ, eski", "İ. İ! İ̇, x", "İ, y", "é. à́) b", "a, b. c;　d", "it's, \tdone.\r\n"])
def test_ids_equal_the_tokenizers(text):
    found = np.frombuffer(WordTokens(DEFINITION).encode([text])[0], "<u4").tolist()
    assert found == Tokenizer.from_str(DEFINITION).encode(text, add_special_tokens=False).ids


def test_words_are_kept_for_the_next_task_but_not_for_long(monkeypatch):
    monkeypatch.setattr(packing, "FORGET_AFTER", 0.5)
    packing._new_word_tokens.cache_clear()
    with packing.word_tokens(DEFINITION) as first:
        first.encode(["noise at night"])
    with packing.word_tokens(DEFINITION) as second:
        assert second is first and "noise" in second.known
    assert packing._new_word_tokens.cache_info().currsize == 1
    time.sleep(1.5)
    assert packing._new_word_tokens.cache_info().currsize == 0
