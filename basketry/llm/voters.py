"""Cheap, noisy labeling functions for toxicity. Each casts a binary vote; the label model estimates its accuracy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.words import TokenizedTexts


def find_lexicon_matches(
    words: TokenizedTexts, lexicon: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, lexicon index, count) for each lexicon word in each text, sorted by those indices."""
    word_idx = (
        pc.index_in(words.vocabulary, pa.array(lexicon, words.vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero((word_idx >= 0)[words.codes])
    stride = max(len(lexicon), 1)
    pairs, counts = np.unique(
        words.owners(positions) * stride + word_idx[words.codes[positions]],
        return_counts=True,
    )
    return pairs // stride, pairs % stride, counts


class LexiconVoter(NamedTuple):
    """Flags texts with at least `min_distinct` distinct lexicon words making up at least `min_share` of all words."""

    name: str
    lexicon: Sequence[str]
    min_distinct: int = 1
    min_share: float = 0.0

    def vote(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        text_idx, _, counts = find_lexicon_matches(words, self.lexicon)
        distinct = np.bincount(text_idx, minlength=len(texts))
        hits = np.bincount(text_idx, counts, len(texts))
        return (distinct >= self.min_distinct) & (
            hits >= self.min_share * words.counts()
        )


class PatternVoter(NamedTuple):
    """Flags texts that contain a match for an RE2 pattern."""

    name: str
    pattern: str

    def vote(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        return pc.match_substring_regex(texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | PatternVoter

# Common abusive words in English, German, French and Spanish, grouped by category.
_STUPIDITY = """cretin dumb dumbass fool idiot idiots imbecile moron morons stupid
    dummkopf trottel vollidiot abruti crétin imbécile estúpido idiota imbécil""".split()
_CONTEMPT = "clown coward jerk loser losers pathetic useless worthless versager minable patético".split()
_DISGUST = "disgusting filth filthy garbage parasite scum trash vermin abschaum ordure basura escoria".split()
_PROFANITY = """asshole bastard bitch bullshit fuck fucking shit
    arschloch scheiße connard merde putain cabrón gilipollas mierda""".split()
_ABUSE = [*_STUPIDITY, *_CONTEMPT, *_DISGUST, *_PROFANITY]

VOTERS = (
    LexiconVoter("stupidity", _STUPIDITY),
    LexiconVoter("contempt", _CONTEMPT),
    LexiconVoter("disgust", _DISGUST),
    LexiconVoter("profanity", _PROFANITY),
    LexiconVoter("dense_abuse", _ABUSE, min_share=0.005),
    PatternVoter(
        "aimed_abuse",
        rf"(?i)\byou(?:'re| are)?(?: (?:a|an|such|so|all))* (?:{'|'.join(_ABUSE)})\b",
    ),
    PatternVoter(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    ),
    PatternVoter(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|hate|destroy) you|kill yourself|you (?:should|deserve to) die)\b",
    ),
    PatternVoter(
        "masked_abuse",
        r"(?i)\b(?:f[*#]+c?k|sh[*1!]t|b[*1!]tch|a[*$]{2}hole|1d[i1][o0]t|id[i1]0t|stup1d)",
    ),
    PatternVoter("shouting", r"\b[A-Z]{3,} [A-Z]{2,} [A-Z]{2,}!"),
)
