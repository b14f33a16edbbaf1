"""Dense features for toxicity classification, and term extraction for building lexicons."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlens.llm.batches import Words, to_byte_buffer

# Seed lexicon of common English insults, independent of the training labels.
INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak fuck fucking garbage
    idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid
    trash ugly vermin worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself youre u ur du dich dir dein deine euch tu toi vous votre usted ustedes
    vosotros
""".split()

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_LENGTHS = (4, 5, 6, 7)

# Log-likelihood ratio thresholds for treating a learnt term as suspected or established toxic.
SUSPECTED, ESTABLISHED = 5.0, 12.0

_PROXIMITY_WINDOW = 5
_EDGE_PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿"

FEATURES = (
    "log_words",
    "insult_hits",
    "insult_density",
    "established_hits",
    "established_density",
    "suspected_hits",
    "suspected_density",
    "strongest_evidence",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)


def count_terms(texts: pa.Array) -> pa.RecordBatch:
    """Return the document frequency of each normalised word and stem."""
    words = Words.of(texts)
    stride = len(words.vocabulary) + 1
    text_ids, word_ids = np.divmod(
        pc.unique(words.owners * stride + words.ids).to_numpy(), stride
    )
    batches = []
    for terms in _extract_terms(_normalise_words(words.vocabulary)[0]):
        encoded = terms.dictionary_encode(null_encoding="encode")
        term_ids = (
            pc.unique(
                text_ids * stride + encoded.indices.to_numpy()[word_ids]
            ).to_numpy()
            % stride
        )
        doc_freq = np.bincount(term_ids, minlength=len(encoded.dictionary))
        batches.append(
            pa.record_batch({"term": encoded.dictionary, "n": doc_freq}).drop_null()
        )
    return pa.concat_batches(batches)


def measure(texts: pa.Array, lexicon: pa.Table) -> pa.Array:
    """Compute ``FEATURES`` for each text, using the ``evidence`` for each lexicon ``term``."""
    words = Words.of(texts)
    normalised, is_obfuscated = _normalise_words(words.vocabulary)
    term_evidence = (
        lexicon["evidence"].take(pc.index_in(t, lexicon["term"]))
        for t in _extract_terms(normalised)
    )
    evidence = pc.max_element_wise(*term_evidence, 0.0).to_numpy()[words.ids]

    def to_token_mask(vocabulary_mask: pa.Array) -> np.ndarray:
        return vocabulary_mask.to_numpy(zero_copy_only=False)[words.ids]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts))

    is_insult = to_token_mask(pc.is_in(normalised, pa.array(INSULTS)))
    is_second_person = to_token_mask(pc.is_in(normalised, pa.array(SECOND_PERSON)))
    hits = {
        "insult": is_insult,
        "established": is_insult | (evidence >= ESTABLISHED),
        "suspected": is_insult | (evidence >= SUSPECTED),
    }
    max_evidence = np.zeros(len(texts))
    np.maximum.at(
        max_evidence, words.owners[hits["suspected"]], evidence[hits["suspected"]]
    )
    data, offsets = to_byte_buffer(texts)
    punctuation_positions = np.flatnonzero((data == ord("!")) | (data == ord("?")))

    n_words = words.counts().clip(1)
    features = {
        "log_words": np.log(n_words),
        **{f"{name}_hits": count_per_text(mask) for name, mask in hits.items()},
        **{
            f"{name}_density": count_per_text(mask) / n_words
            for name, mask in hits.items()
        },
        "strongest_evidence": max_evidence,
        "second_person_density": count_per_text(is_second_person) / n_words,
        "second_person_proximity": _proximity_scores(
            words, hits["suspected"], is_second_person
        ),
        "capitals_rate": count_per_text(
            to_token_mask(pc.utf8_is_upper(words.vocabulary))
        )
        / n_words,
        "punctuation_rate": np.diff(np.searchsorted(punctuation_positions, offsets))
        / n_words,
        "obfuscation_rate": count_per_text(to_token_mask(is_obfuscated)) / n_words,
    }
    values = np.column_stack([features[name] for name in FEATURES]).ravel()
    return pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(
        pa.list_(pa.float64())
    )


def _normalise_words(raw_words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase, trim and deobfuscate words, flagging those that mix letters with non-letters."""
    normalised = pc.utf8_trim(pc.utf8_lower(raw_words), _EDGE_PUNCTUATION)
    is_obfuscated = pc.and_not(
        pc.utf8_is_lower(normalised), pc.utf8_is_alpha(normalised)
    )
    deobfuscated = normalised.filter(is_obfuscated)
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    deobfuscated = pc.replace_substring_regex(deobfuscated, r"\PL+", "")
    return pc.replace_with_mask(normalised, is_obfuscated, deobfuscated), is_obfuscated


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their hyphen-suffixed stems of each length, null if a word is too short."""
    lengths = pc.utf8_length(words)
    terms = [words]
    for n in STEM_LENGTHS:
        stems = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, n), n + 1, "-")
        terms.append(pc.if_else(pc.greater_equal(lengths, n), stems, None))
    return terms


def _proximity_scores(
    words: Words, hits: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Sum, per text, each hit's inverse distance to the nearest second-person pronoun in range."""
    positions = np.flatnonzero(hits)
    inverse_distances = np.zeros(len(positions))
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbours in (positions - distance, positions + distance):
            neighbours = neighbours.clip(0, max(len(hits) - 1, 0))
            in_same_text = words.owners[neighbours] == words.owners[positions]
            inverse_distances[is_second_person[neighbours] & in_same_text] = (
                1 / distance
            )
    return np.bincount(words.owners[positions], inverse_distances, words.n_texts)
