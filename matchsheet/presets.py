"""Tournament rules that depend on the edition year.

These are the per-year exceptions of the tournament preset, kept as plain values so each job reads
them as literals in its Spark expressions (constant-folded by the optimizer).
"""

# Squad pages of these years title each team with an h2 heading; all other years use h3.
H2_HEADING_YEARS = (1934, 1938)
# Editions without group standings.
NO_STANDINGS_YEARS = (1934, 1938)
# Editions whose standings goal difference is always read as 0.
ZERO_GOAL_DIFFERENCE_YEARS = (1958, 1962, 1966)
# Editions with two group rounds, told apart by the group label.
TWO_ROUND_YEARS = (1950, 1974, 1978, 1982)
# Editions whose results pages list group matches in plain layout tables instead of match boxes.
LAYOUT_TABLE_YEARS = (1990,)
# Editions whose squad tables list each player's goals.
GOALS_YEARS = (2018, 2022)
# Up to this year a missing shirt number is written "-".
LAST_UNNUMBERED_YEAR = 1950
# After this year a "[a]" mark on points adds the fair-play note to the result.
FAIR_PLAY_AFTER_YEAR = 1970
# The edition whose final round is a group table headed "Final result".
FINAL_ROUND_TABLE_YEAR = 1950
# The single city of the first edition, used when a card names only its venue.
SINGLE_CITY = {1930: "Montevideo"}
# A win gives three points from this year on, and two before.
THREE_POINTS_FROM = 1994
# The member standing for a drawn match in the team dimension.
DRAW_TEAM = "Match Drawn"
DRAW_CODE = "Draw"
# Suffix appended to a standings result when its points carry the fair-play mark.
FAIR_PLAY_SUFFIX = " (Fair Play Points)"
DEFAULT_RESULT = "Eliminated"
