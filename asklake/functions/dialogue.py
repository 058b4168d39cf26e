"""Prompt rendering and response parsing for LLM-generated question-answer pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from asklake.functions.text import coalesce_to_empty_array, trim_white_space

# Positional arguments: category, title, number of pairs, audience, excerpt.
PROMPT_TEMPLATE = """\
Task: write %3$d question and answer pairs on the %1$s article "%2$s" for the readers of %4$s.

Ask the way a curious forum member would. Give each question its own subject, and mix easy ones \
with hard ones. Answer in three to five friendly sentences that quote concrete details. Use only \
what the article says, and leave out opinions.

Article:
%5$s

Reply with the numbered pairs alone, one line each, like this:
Q1: <first question>
A1: <its answer>"""


def audience(category: Column) -> Column:
    """Return the target forum name for a category, such as ``r/AskFilm``."""
    initial = F.upper(F.substring(category, 1, 1))
    return F.concat(F.lit("r/Ask"), initial, F.substr(category, F.lit(2)))


def render_prompt(
    category: Column, title: Column, pair_count: Column, excerpt: Column
) -> Column:
    """Render the prompt for one page. Values are inserted verbatim, regardless of content."""
    return F.format_string(
        PROMPT_TEMPLATE, category, title, pair_count, audience(category), excerpt
    )


def parse_qa_lines(reply: Column) -> Column:
    """Parse ``Q...:`` and ``A...:`` lines into ``struct<asks, text>``, ignoring other lines."""
    lines = F.transform(coalesce_to_empty_array(F.split(reply, "\n")), trim_white_space)
    qa_lines = F.filter(lines, lambda line: line.rlike("^[QA][^:]*:"))
    return F.transform(
        qa_lines,
        lambda line: F.struct(
            line.startswith("Q").alias("asks"),
            trim_white_space(F.substr(line, F.instr(line, ":") + 1)).alias("text"),
        ),
    )


def count_questions(qa_lines: Column) -> Column:
    """Count the question lines, including empty and unanswered ones."""
    return F.size(F.filter(qa_lines, lambda line: line["asks"]))


def extract_qa_pairs(qa_lines: Column) -> Column:
    """Return a ``struct<q, a>`` for each non-empty question directly followed by an answer."""

    def to_pair(line: Column, next_line: Column) -> Column:
        is_pair = line["asks"] & (line["text"] != "") & ~next_line["asks"]
        return F.when(
            is_pair, F.struct(line["text"].alias("q"), next_line["text"].alias("a"))
        )

    return F.array_compact(
        F.zip_with(qa_lines, F.slice(qa_lines, 2, F.size(qa_lines)), to_pair)
    )
