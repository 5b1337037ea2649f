"""Generate counterfactual texts by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Groups of interchangeable terms. Each ends with a neutral term, so that a model cannot become
# invariant to the swaps simply by penalizing all identity terms equally.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist local",
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists neighbours",
    "gay lesbian bisexual queer transgender nonbinary homosexual heterosexual straight tall",
    "black white asian african european arab latino hispanic mexican chinese indian nearby",
    "immigrants refugees foreigners natives africans asians arabs mexicans visitors",
    "woman man girl boy person",
    "women men girls boys people",
    "disabled deaf blind autistic elderly young busy",
)


def generate_counterfactuals(
    text: str, term_groups: Sequence[str], n_variants: int
) -> Iterator[str]:
    """Yield `n_variants` lowercased copies with all identity terms swapped, or none if there are none.

    All terms in a group are rotated by the same offset, so distinct terms stay distinct.
    """
    term_groups = map(str.split, term_groups)
    term_lookup = {
        term: (terms, term_idx)
        for terms in term_groups
        for term_idx, term in enumerate(terms)
    }
    tokens = re.split(r"(\w+)", text.lower())
    mentions = [
        (token_idx, *term_lookup[token])
        for token_idx, token in enumerate(tokens)
        if token in term_lookup
    ]
    seed = zlib.crc32(text.encode())
    for offset in range(seed, seed + n_variants) if mentions else ():
        for token_idx, terms, term_idx in mentions:
            tokens[token_idx] = terms[
                (term_idx + 1 + offset % max(len(terms) - 1, 1)) % len(terms)
            ]
        yield "".join(tokens)
