"""The Hugging Face loader, run against a made-up stand-in of the transformers module."""

import re
import sys
import types

import pytest

from starcast.operators.inference import HuggingFaceLoader


class WordTokenizer:
    """Made up for the test: one token per word, eight words and two special tokens to a window."""

    model_max_length = 10

    def num_special_tokens_to_add(self):
        return 2

    def __call__(self, text, add_special_tokens, return_offsets_mapping):
        return {"offset_mapping": [m.span() for m in re.finditer(r"\S+", text)]}


@pytest.fixture
def fake_transformers(monkeypatch):
    calls = []

    def pipeline(task, model, device):
        calls.append((task, model, device))

        def run(texts, **kwargs):
            calls.append((list(texts), kwargs))
            if task == "text-classification":
                good = [t.count("good") / max(len(t.split()), 1) for t in texts]
                return [[{"label": "5 stars", "score": g}, {"label": "1 star", "score": 1 - g}] for g in good]
            return [{"generated_text": str(1 + len(t) % 5)} for t in texts]

        run.tokenizer = WordTokenizer()
        return run

    module = types.ModuleType("transformers")
    module.pipeline = pipeline
    monkeypatch.setitem(sys.modules, "transformers", module)
    return calls


def test_classifier_answers_top_labels(fake_transformers):
    predict = HuggingFaceLoader("some/model", "classifier")()
    assert predict(["good", "bad", ""]) == ["5 stars", "1 star", "1 star"]
    assert fake_transformers[0] == ("text-classification", "some/model", -1)


def test_classifier_rates_every_part_of_a_long_text(fake_transformers):
    predict = HuggingFaceLoader("some/model", "classifier")()
    long = "bad " * 8 + "good " * 30
    assert predict([long, "bad"]) == ["5 stars", "1 star"]
    pieces, _ = fake_transformers[1]
    assert "".join(pieces[:-1]) == long and all(len(p.split()) <= 8 for p in pieces)


def test_generator_gets_whole_prompts(fake_transformers):
    predict = HuggingFaceLoader("some/t5", "generator", max_new_tokens=1)()
    assert predict(["a"]) == ["2"]
    assert fake_transformers[1] == (["a"], {"max_new_tokens": 1})


def test_unknown_mode():
    with pytest.raises(ValueError):
        HuggingFaceLoader("m", "ranker")
