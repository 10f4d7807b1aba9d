"""Text helpers: whitespace tokens and the English stop-word list.

Tokens follow MLlib's ``Tokenizer``: lower-case the text, then split at
every single whitespace character (space, tab, newline, vertical tab, form
feed, carriage return).  Leading and inner empty tokens stay, trailing ones
are dropped, an empty text is one empty token, and text made only of
whitespace has none.  Unlike ``Tokenizer``, a NULL text gives no tokens
instead of failing.  Everything is a Spark SQL expression, so tokenizing
runs in generated code with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# MLlib's default English stop words (StopWordsRemover, "english"), in its order.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't "
    "won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's "
    "ought that's there's what's when's where's who's why's would"
).split()


def tokens(text: Column | str) -> Column:
    """array<string> of whitespace tokens of the lower-cased text."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, WHITESPACE + "+\\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), empty)
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), empty)
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def is_stop_word(token: Column | str) -> Column:
    """True when the token equals a stop word, ignoring case."""
    token = F.col(token) if isinstance(token, str) else token
    return F.lower(token).isin(STOP_WORDS)
