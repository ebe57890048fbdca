"""rostermill: turn drifting monthly roster reports into clean student and progress history on Spark.

Every job is a composition of DataFrame operators. Column names, keys, aliases and the level
ladder are arguments, so one plan serves any number of centres, files and layouts.
"""

__version__ = "0.1.0"
