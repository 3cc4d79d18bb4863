"""Hand-made on-time files small enough to check by eye.

All codes, names and tail numbers are made up for the tests. The cases:

* flight 2: early departure counts 0 and does not offset a late arrival (5 min)
* flight 3: late departure across midnight counts 0 (20 min in total)
* flights 4, 5: 4 never departed; 5 departed but has no arrival
* flight 13: ``24:00:00`` is valid (10 min); ``A2`` shares its name with ``AA``
* flight 14: early departure across midnight counts 1,430 min
* flights 14, 16, 17: tail ``N10`` is shared with a foreign carrier
* flight 18: unknown carrier, counts for airports only
* flight 19, airline ``XX``, aircraft ``N9``: short rows, dropped by the scans
* ``N1``-``N3``: the 737 has 4 flights and ``N3`` has 3, but the A320 ranks first
* ``N3``, ``N4``: one model under two manufacturers is listed once
* ``N8``: the sixth distinct model is cut off
"""

from __future__ import annotations

import os

AIRLINES_CSV = """carrier_code,airline_name,country
AA,Alpha Air,United States
A2,Alpha Air,United States
US,US Wings,United States
UN,United Lines,United States
CA,Maple Air,Canada
XX,Short Row
"""

AIRCRAFTS_CSV = """tail_number,u1,manufacturer,u3,model,u5,u6,u7,u8
N1,,BOEING,,737,,,,
N2,,BOEING,,737,,,,
N3,,AIRBUS,,A320,,,,
N4,,AIRBUS INDUSTRIE,,A320,,,,
N5,,EMBRAER,,E190,,,,
N6,,SAAB,,340B,,,,
N7,,CESSNA,,T337,,,,
N8,,PIPER,,PA28,,,,
N9
N10,,DEHAVILLAND,,DHC8,,,,
N11,,FOKKER,,F100,,,,
"""

FLIGHTS_CSV = """flight_id,carrier_code,u2,flight_date,origin,u5,tail_number,sched_dep,sched_arr,actual_dep,actual_arr,u11
1,AA,,1994-01-01,ORD,,N3,08:00:00,10:00:00,08:10:00,10:20:00,
2,AA,,1994-01-02,ORD,,N3,08:00:00,10:00:00,07:50:00,10:05:00,
3,AA,,1994-01-03,ORD,,N3,23:50:00,01:00:00,00:10:00,01:20:00,
4,AA,,1994-01-04,DFW,,N1,08:00:00,10:00:00,,,
5,AA,,1994-01-05,DFW,,N1,08:00:00,10:00:00,08:05:00,,
6,AA,,1995-01-01,ATL,,N2,08:00:00,10:00:00,08:00:00,10:00:00,
7,AA,,1995-01-02,ATL,,N2,08:00:00,10:00:00,08:00:00,10:00:00,
8,AA,,1995-01-03,ATL,,N4,08:00:00,10:00:00,08:00:00,10:00:00,
9,AA,,1995-01-04,ATL,,N5,08:00:00,10:00:00,08:00:00,10:00:00,
10,AA,,1995-01-05,ATL,,N6,08:00:00,10:00:00,08:00:00,10:00:00,
11,AA,,1995-01-06,ATL,,N7,08:00:00,10:00:00,08:00:00,10:00:00,
12,AA,,1995-01-07,ATL,,N8,08:00:00,10:00:00,08:00:00,10:00:00,
13,A2,,1994-02-01,ATL,,N9,23:00:00,23:50:00,23:00:00,24:00:00,
14,US,,1994-03-01,DFW,,N10,00:05:00,02:00:00,23:55:00,01:50:00,
15,UN,,1994-04-01,SEA,,N11,09:00:00,11:00:00,09:00:00,11:00:00,
16,CA,,1994-05-01,YYZ,,N10,09:00:00,11:00:00,09:30:00,11:30:00,
17,CA,,1995-05-02,YYZ,,N10,09:00:00,11:00:00,09:00:00,11:00:00,
18,ZZ,,1994-06-01,ATL,,N1,09:00:00,11:00:00,09:00:00,11:00:00,
19,AA,,1994-07-01,ORD
"""


def write_files(root: str, flights: str = FLIGHTS_CSV, airlines: str = AIRLINES_CSV,
                aircrafts: str = AIRCRAFTS_CSV) -> dict[str, str]:
    """Write the three files, each in its own folder, and return the folders."""
    paths = {}
    for name, text, file_name in (
        ("flights", flights, "ontime_flights.csv"),
        ("airlines", airlines, "ontime_airlines.csv"),
        ("aircrafts", aircrafts, "ontime_aircrafts.csv"),
    ):
        folder = os.path.join(root, name)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, file_name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
        paths[name] = folder
    return paths
