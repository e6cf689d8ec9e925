"""Labelled lines that teach the forms of personal data. All of them are made up.

A span is written as {kind:text}. Lines without one show what only looks like
personal data: dates, prices, versions, times, and numbers of orders or parts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

EXAMPLES = """\
Call {phone:212-555-0134} before noon or leave a message.
Reach the desk at {phone:(415) 555-0172} on weekdays.
Tel. {phone:646.555.0199}, fax on request.
Our number is {phone:1-800-555-0147} and the line is free.
mobile {phone:0170 555 01234} evenings only
phone {phone:020 7946 0958}
Ring {phone:(020) 7946 0123} and ask for the clerk.
{phone:303-555-0118} is the number of the front office.
She wrote down {phone:(702) 555-0165}, then hung up.
Dial {phone:+1 (503) 555-0111} from abroad.
Fax: {phone:+49 30 5550 1234}
Write to {email:jane.roe@example.com} for a copy.
{email:info@example.org} answers within a day.
Mail {email:r.miles22@mail4.example.com} or come by.
Contact {email:jane (at) example (dot) com} about the flat.
Send it to {email:office [at] example [dot] org} today.
My address is {email:tom at example dot com}, thanks.
Ask {email:clerk(at)example.org} for the file.
Reports go to {email:desk [at] example.net} every week.
The host answered from {ip:192.0.2.17} at night.
Blocked {ip:198.51.100.4} after five attempts.
login from {ip:203.0.113.250} failed
Traffic to {ip:192.0.2[.]44} was dropped.
See {ip:203[.]0[.]113[.]9} in the list of hosts.
Card {card:4111 1111 1111 1111} was charged twice.
Paid with {card:5500-0000-0000-0004} on Monday.
{card:4012888888881881} expires in May.
The receipt shows {card:4111.1111.1111.1111} in full.
card no. {card:3782 822463 10005} declined
charged to {card:6011000990139424}, thank you
numbers 53820953013749 {card:4012888888881881} and more
{card:4111111111111111} {card:5500000000000004}
The hearing is on 2024-03-15 in room 12.
Filed 03/15/2024, answered 04/02/2024.
Version 10.2.4 replaces 10.2.3 and 9.8.
It costs 1,299.00 or 3 payments of 433.00.
Open from 8:30 to 17:45, closed on 25.12.
See pages 112-118 and 204-209 of volume 3.
Order 4500012345 left the store at 14:05.
Part 978-3-16-148410-0 is out of print.
In 1998 about 12 000 people lived there, in 2008 only 9 500.
Case 24-C-15-001234 was dismissed.
The score was 21-19, 18-21 and 21-17.
Section 4.1.2.7.3 applies to rooms of 20.5 to 30.5 m2.
We met at the corner, by the red dot on the map.
He looked at example 3 and at the dot above the i.
A ratio of 16:9 at 1920 x 1080, 60 Hz.
token = "9f86d081884c7d659a2feaa0c55ad015"
Figures 1.1, 1.2 and 1.3 show 100, 200 and 300 trials.
lot 20240315001 of 500 pieces
| 12 | 48 | 1024 | 77 |
id 00012345678901 and 99887766554433221100
The sum of 0.25 and 0.75 is 1.
Meet @ 7 in the hall, bring 2 chairs.
Rooms 101 102 103 104 are free.
10 20 30 40 50 60 70 80 90 100"""

MARK = re.compile(r"\{(\w+):([^{}]*)\}")


def parse_example(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    """The plain text of a marked line, and its spans as (kind, start, end)."""
    text, spans, end = "", [], 0
    for mark in MARK.finditer(line):
        text += line[end : mark.start()]
        spans.append((mark[1], len(text), len(text) + len(mark[2])))
        text += mark[2]
        end = mark.end()
    return text + line[end:], spans


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The lines as a table of ``text`` and its ``spans``."""
    rows = [parse_example(line) for line in EXAMPLES.splitlines()]
    return spark.createDataFrame(rows, "text string, spans array<struct<kind:string,start:int,end:int>>")
