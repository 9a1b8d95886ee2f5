"""Spark-native analytics for dated, geolocated incident records.

Subpackages:

* ``functions`` - column expressions that parse raw feed text;
* ``sources`` - readers, writers and scratch space;
* ``operators`` - DataFrame-to-DataFrame operators (cleaning, filters,
  series, hexagonal maps, game-day comparisons, keyed-table loads,
  forecasts);
* ``plans`` - jobs over whole tables that compose the operators;
* ``streaming`` - Structured Streaming versions of the loads and counts.
"""

__version__ = "0.1.0"
