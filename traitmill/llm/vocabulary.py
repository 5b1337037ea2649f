"""Word lists shared by several operators."""

# The most common function words in each language.
STOP_WORDS = {
    "en": "a an and are as at be but by for from has have he if in is it not of on or she that "
    "the they this to was we were what which with you",
    "fr": "au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui "
    "sur un une",
    "de": "als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie "
    "und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}

ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)
