"""A small synthetic input dataset whose expected results can be computed by hand."""

from pathlib import Path
from typing import NamedTuple

from reelrank.sources.tables import Table
from tests.support import write_lines

MOVIE_LINES = [
    "1^ Orbit Nine ^A long trip^101 minutes^May 1, 2001^2000^English^Action|Adventure|Sci-Fi^A^C",
    '2^Ridge^A "steep" climb^95 minutes^^1999^English^Action|Adventure^A One^C Three',
    "3^Two Cafes^Lunch, then dinner^88 minutes^^2003^French^Comedy|Romance^D Four^E Five",
    "4^Slip^^80 minutes^^2004^English^Comedy^D Four^",
    "5^Drums^^120 minutes^^1960^English^Musical|War^F Six^G Seven",
    "6^Untitled^^^^^^(no genres listed)^^G Seven",
    "7^Ridge II^^97 minutes^^2002^English^Action|Adventure^A One^C Three",
    "8^Signal^^99 minutes^^2010^English^Science Fiction^B Two^E Five^ignored extra",
]
RATING_LINES = [
    "1,1,5.0,1260759144",
    "1,2,4.0,1262303999",
    "1,3,3.0,1262304000",
    "2,1,3.0,1262304000",
    "2,2,4.0,1264982400",
    "2,5,2.5,1264982400",
    "3,1,4.0,1262304000",
    "3,8,0.5,1264982400",
    "3,99,5.0,1264982400",
]
TAG_LINES = [
    "1,1,space,1260759144",
    "2,1, space ,1260759145",
    "3,1,Space,1260759146",
    "1,3,slow,1260759147",
    "1,99,orphan,1260759148",
]


class InputFiles(NamedTuple):
    movie_lines: Table
    rating_lines: Table
    tag_lines: Table


def write_input_files(
    directory: Path, movies=MOVIE_LINES, ratings=RATING_LINES, tags=TAG_LINES
):
    """Write the movie, rating and tag text files to ``directory``."""
    return InputFiles(
        write_lines(directory / "movies.txt", movies),
        write_lines(directory / "ratings.txt", ratings),
        write_lines(directory / "tags.txt", tags),
    )
