"""Edit distance between words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, length, when

MAX_EDITS = 2

# Each pattern matches "<word> <term>" if only the named edits are needed to turn the word into the term.
_SWAP = r"(\S*)(\S)(\S)(\S*+) \1\3\2\4"
_TWO_SWAPS = r"(\S*)(\S)(\S)(\S*)(\S)(\S)(\S*+) \1\3\2\4\6\5\7"
_SWAP_THEN_EDIT = r"(\S*)(\S)(\S)(?=\S*+ \1\3\2)(\S*)\S?(\S*+) \1\3\2\4.?\5"
_EDIT_THEN_SWAP = r"(\S*)(?=\S*+ \1)\S?(\S*)(\S)(\S)(\S*+) \1.?\2\4\3\5"


def edit_distance(word: Column, term: Column) -> Column:
    """Return the optimal string alignment distance from a word without spaces to a term, or null if it exceeds two.

    This is the Levenshtein distance, except that an adjacent transposition counts as one edit instead of two. Only
    pairs with a Levenshtein distance of two to four can be affected, so only those are checked for transpositions.
    """

    def matches_edit_pattern(pattern: str) -> Column:
        return concat_ws(" ", word, term).rlike(rf"(?s)\A{pattern}\z")

    levenshtein = F.levenshtein(word, term, 2 * MAX_EDITS)
    same_length = length(word) == length(term)
    return (
        when(levenshtein < 0, None)
        .when((levenshtein == 2) & same_length & matches_edit_pattern(_SWAP), 1)
        .when(levenshtein <= 2, levenshtein)
        .when(
            (levenshtein == 3)
            & (
                matches_edit_pattern(_SWAP_THEN_EDIT)
                | matches_edit_pattern(_EDIT_THEN_SWAP)
            ),
            2,
        )
        .when(same_length & matches_edit_pattern(_TWO_SWAPS), 2)
    )
