import os
import time
import weakref

from quarry.llm import bpe
from quarry.llm.packing import VOCABULARY


def test_idle_workers_give_encoders_back(monkeypatch):
    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    first = list(bpe.encoder(path).encode(["some words", "more words"]))
    held = weakref.ref(bpe.encoder(path))
    assert held() is not None  # the next task finds it
    end = time.monotonic() + 20
    while held() is not None and time.monotonic() < end:
        time.sleep(0.1)
    assert held() is None
    assert list(bpe.encoder(path).encode(["some words", "more words"])) == first
