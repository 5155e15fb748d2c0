"""License notice detection using a paragraph classifier and template matching.

A multinomial logistic regression over sparse word n-grams assigns each paragraph to a license
family or to ``UNKNOWN``, which covers ordinary prose and unlisted licenses. A holdout set is used
to calibrate the probabilities and the decision threshold. A prediction is confirmed if the
paragraph also contains most of the phrases in one of that family's templates.

The scan only reports matching text. It does not determine how a document may be used.
"""

import random
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from eventmill.llm import license_texts
from eventmill.llm.fitting import minimize
from eventmill.llm.paragraphs import NGramVocabulary, Incidence, Paragraphs
from eventmill.llm.rows import pack_rows, hash_to_unit_interval, unpack_rows
from eventmill.llm.sharing import PortableBroadcast
from eventmill.llm.texts import layout, map_texts, cumulative_offsets, text_or_empty
from eventmill.sizes import ensure_parallelism

UNKNOWN = "unknown"
MAX_BACKGROUND_LINES = 2_000

_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
_EXAMPLES_PER_FAMILY = 150
_MAX_EXAMPLE_LENGTH = 2_000
_L2_PENALTY = 1e-5
_MAX_ITERATIONS = 60
_SENTENCE_PATTERN = re.compile(r"(?s)\S.*?(?:[.!?](?=\s)|\Z)")


class LicenseFinding(NamedTuple):
    """A candidate license notice and its character span."""

    start: int
    end: int
    family: str
    probability: float
    template_share: float
    confirmed: bool


def build_default_templates() -> dict[str, list[str]]:
    """Return each family's templates: its notices, plus its names in every citation format."""
    templates = {
        family: list(notices) for family, notices in license_texts.NOTICES.items()
    }
    for family, names in license_texts.LICENSE_NAMES.items():
        templates.setdefault(family, []).extend(_format_citations(names))
    return templates


def _format_citations(names: Sequence[str]) -> list[str]:
    return [
        fmt.format(name) for name in names for fmt in license_texts.CITATION_TEMPLATES
    ]


class LicenseModel:
    """A license classifier with template-based confirmation, trained on construction.

    Training examples are the ``templates``: verbatim, slightly perturbed, and embedded in
    ``background`` paragraphs. A quarter are held out for calibration, which limits the fraction of
    unknown holdout paragraphs assigned a family to ``max_fpr`` (the false positive rate).
    Confirmation requires matching at least ``min_share`` of a template's word bigrams and trigrams.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        background: Sequence[str] = (),
        *,
        max_fpr: float = 0.002,
        min_share: float = 0.7,
        seed: int = 0,
    ):
        self.families = [UNKNOWN, *templates]
        self._min_share = min_share
        class_texts = [
            [
                *_format_citations(license_texts.OTHER_LICENSE_NAMES),
                *license_texts.HARD_NEGATIVES,
            ]
        ]
        class_texts += templates.values()
        paragraphs = Paragraphs.each([text for texts in class_texts for text in texts])
        self._vocabulary = NGramVocabulary(paragraphs)
        self._phrases = [self._phrase_table(texts) for texts in class_texts]
        texts, labels = _generate_training_examples(
            class_texts, self._without_notices(background), random.Random(seed)
        )
        n_holdout = len(texts) // 4
        self._fit(self._features(texts[n_holdout:]), labels[n_holdout:])
        self._calibrate(self._features(texts[:n_holdout]), labels[:n_holdout], max_fpr)

    def scan(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return one list of findings per text, covering all of its paragraphs."""
        paragraphs = Paragraphs.of(texts)
        probs = self._chances(self._vocabulary.features(paragraphs))
        candidates = np.flatnonzero(probs[:, 0] < self._max_unknown)
        data, offsets = layout(texts)
        text_indices = (
            np.searchsorted(offsets, paragraphs.bounds[candidates], side="right") - 1
        )
        findings = [[] for _ in range(len(texts))]
        for text_idx in np.unique(text_indices):
            char_offsets = cumulative_offsets(
                data[offsets[text_idx] : offsets[text_idx + 1]] & 0xC0 != 0x80
            )
            for i in candidates[text_indices == text_idx]:
                start = int(char_offsets[paragraphs.bounds[i] - offsets[text_idx]])
                findings[text_idx] += self._findings(paragraphs.text(i).rstrip(), start)
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    def _findings(self, paragraph: str, offset: int) -> list[LicenseFinding]:
        """Return the best finding per family, omitting unconfirmed ones if any is confirmed.

        Sentences are also scored individually, since each may be a separate notice.
        """
        spans = [sentence.span() for sentence in _SENTENCE_PATTERN.finditer(paragraph)]
        spans.append((0, len(paragraph)))
        features = self._features([paragraph[start:end] for start, end in spans])
        findings = []
        for i, (probs, (start, end)) in enumerate(zip(self._chances(features), spans)):
            if probs[0] < self._max_unknown:
                family = 1 + int(probs[1:].argmax())
                share = self._template_share(family, features.row(i))
                prediction = (
                    self.families[family],
                    probs[family],
                    share,
                    share >= self._min_share,
                )
                findings.append(
                    LicenseFinding(offset + start, offset + end, *prediction)
                )
        best = {}
        for finding in sorted(findings, key=lambda finding: -finding.template_share):
            best.setdefault(finding.family, finding)
        return sorted([f for f in best.values() if f.confirmed] or best.values())

    def _chances(self, features: Incidence) -> np.ndarray:
        return _softmax(features.times(self._weights) + self._biases)

    def _features(self, texts: Sequence[str]) -> Incidence:
        return self._vocabulary.features(Paragraphs.each(texts))

    def _phrase_table(self, texts: Sequence[str]) -> np.ndarray:
        """Build an n-gram by template matrix of phrase weights, normalized per template."""
        features = self._features(texts)
        table = np.zeros((len(self._vocabulary), len(texts)))
        for i in range(len(texts)):
            table[features.row(i), i] = self._vocabulary.is_phrase[features.row(i)]
        return (table / np.maximum(table.sum(axis=0), 1)).astype(np.float32)

    def _template_share(self, family: int, ngrams: np.ndarray) -> float:
        return round(float(self._phrases[family][ngrams].sum(axis=0).max()), 4)

    def _without_notices(self, texts: Sequence[str]) -> list[str]:
        """Return the paragraphs that resemble no template, for use as negative examples."""
        features = self._features(texts)
        families = range(1, len(self.families))
        return [
            text
            for i, text in enumerate(texts)
            if all(
                self._template_share(family, features.row(i)) < 0.4
                for family in families
            )
        ]

    def _fit(self, features: Incidence, labels: np.ndarray) -> None:
        one_hot = np.eye(len(self.families))[labels]
        features_t = features.transposed(len(self._vocabulary))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights, biases = parameters[:-1], parameters[-1]
            probs = _softmax(features.times(weights) + biases)
            errors = (probs - one_hot) / len(labels)
            loss = _log_loss(probs, labels) + _L2_PENALTY / 2 * np.vdot(
                weights, weights
            )
            return loss, np.vstack(
                [features_t.times(errors) + _L2_PENALTY * weights, errors.sum(0)]
            )

        initial_params = np.zeros((len(self._vocabulary) + 1, len(self.families)))
        fitted_params = minimize(loss_and_gradient, initial_params, _MAX_ITERATIONS)
        self._weights, self._biases = fitted_params[:-1], fitted_params[-1]

    def _calibrate(
        self, features: Incidence, labels: np.ndarray, max_fpr: float
    ) -> None:
        """Apply temperature scaling to minimize holdout loss, then set the decision threshold."""
        logits = features.times(self._weights) + self._biases
        temperature = min(
            np.geomspace(0.5, 4, 13),
            key=lambda t: _log_loss(_softmax(logits / t), labels),
        )
        self._weights, self._biases = (
            self._weights / temperature,
            self._biases / temperature,
        )
        unknown_probs = self._chances(features)[labels == 0, 0]
        self._max_unknown = min(0.5, np.quantile(unknown_probs, max_fpr))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _log_loss(probs: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(probs[np.arange(len(labels)), labels] + 1e-300).mean()


def _generate_training_examples(
    class_texts: list[Sequence[str]], background: list[str], rng: random.Random
) -> tuple[list[str], np.ndarray]:
    """Return shuffled training paragraphs and their class labels."""
    contexts = [*background, *license_texts.HARD_NEGATIVES]
    examples = [(text, 0) for text in background]
    for label, texts in enumerate(class_texts):
        for i in range(max(_EXAMPLES_PER_FAMILY, 4 * len(texts))):
            words = texts[i % len(texts)].split()
            if len(words) > 5 and rng.random() < 0.3:
                del words[rng.randrange(3)]
            if rng.random() < 0.5:
                words = [rng.choice(contexts), *words, rng.choice(contexts)]
            examples.append((" ".join(words), label))
    # Add single words as negatives: an isolated word, such as the German "mit", is not a notice.
    words = sorted(
        {word for texts in class_texts for text in texts for word in text.split()}
    )
    examples += [(word, 0) for word in words if word.isalpha()]
    rng.shuffle(examples)
    return [text for text, _ in examples], np.array([label for _, label in examples])


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    *,
    max_background: int = MAX_BACKGROUND_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LicenseModel:
    """Train a model using up to ``max_background`` corpus lines as negative examples."""
    sampled_docs = docs.where(
        hash_to_unit_interval(F.xxhash64(id_col)) * docs.count() < max_background
    )
    lines = sampled_docs.select(
        F.explode(F.split(text_or_empty(text_col), "\n")).alias("line")
    )
    lines = lines.where(F.length("line").between(1, _MAX_EXAMPLE_LENGTH)).distinct()
    sample = lines.orderBy(F.xxhash64("line")).limit(max_background)
    background = [
        line for (line,) in sample.select(F.make_valid_utf8("line")).collect()
    ]
    return LicenseModel(templates or build_default_templates(), background)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, text_col: str = "text"
) -> DataFrame:
    """Scan every paragraph for license notices and add ``findings`` and ``licenses`` columns.

    Each finding has a sentence or paragraph span (zero-based ``start``, exclusive ``end``), the
    predicted ``family`` and its ``probability``, the matched ``template_share``, and a
    ``confirmed`` flag based on that share. Unconfirmed findings are worth reviewing manually.
    ``licenses`` holds the distinct confirmed families, sorted. Both arrays are empty for null or
    empty text. No shuffle is required.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)
    return_type = from_arrow_type(pa.list_(_FINDING_TYPE)).simpleString()
    findings = map_texts(
        text_col, lambda texts: broadcast_model.value.scan(texts), return_type
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    return unpack_rows(
        pack_rows(ensure_parallelism(docs), findings=findings),
        licenses=F.array_sort(F.array_distinct(confirmed)),
        findings=F.col("findings"),
    )
