"""Common stop words for English, German, French and Spanish."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}

ENGLISH_STOP_WORDS = tuple(_STOP_WORDS_BY_LANGUAGE["en"].split())
STOP_WORDS = tuple(
    sorted(
        {word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
