"""Helpers that build full source rows from the few fields relevant to a test case."""


def make_punctuality_rows(*rows):
    """Build punctuality rows from (day, line, rate), with sequential IDs, 4 late trains and a 2-minute delay."""
    return [
        (row_id, day, line, rate, 4, 2.0)
        for row_id, (day, line, rate) in enumerate(rows)
    ]


def make_profile_rows(*rows, zone=None):
    """Build profile rows from (line, station, day type, time slot, share), using "x" as the station label."""
    return [
        (line, "1", station, zone, station and "x", *rest)
        for line, station, *rest in rows
    ]


def make_station_rows(names_by_id):
    """Build station rows from a mapping of station ID to name."""
    return [
        (station, name, None, None, None, None) for station, name in names_by_id.items()
    ]


def fields(rows, *columns):
    """Select the given columns from each row and return a list of tuples."""
    return [tuple(row[column] for column in columns) for row in rows]
