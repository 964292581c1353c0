"""Integer sets encoded as 64-bit bitmap words. Adjacent ids share a word, so far fewer rows are shuffled."""


def word_index(value: str) -> str:
    """Return the index of the bitmap word that contains the value."""
    return f"shiftright(bigint({value}), 6)"


def bit_mask(value: str) -> str:
    """Return the mask for the value's bit within its word."""
    return f"shiftleft(1L, int({value} & 63))"


def decode_bitmap_word(index: str, bits: str) -> str:
    """Decode a bitmap word into an array of the integers it contains."""
    set_positions = f"filter(sequence(0, 63), place -> getbit({bits}, place) = 1)"
    return f"transform({set_positions}, place -> shiftleft({index}, 6) + place)"
