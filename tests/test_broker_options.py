"""Which options reach a broker, seen by stand-ins for Spark's stream reader and writer."""

from __future__ import annotations

from nextaction.sources.streams import read_records, write_records


class Recorder:
    """Stands in for a session, a frame, a reader and a writer; notes every call."""

    def __init__(self):
        self.seen = {}

    @property
    def readStream(self):
        return self

    @property
    def writeStream(self):
        return self

    def format(self, name):
        self.seen["format"] = name
        return self

    def outputMode(self, mode):
        return self

    def options(self, **named):
        self.seen.update(named)
        return self

    def option(self, name, value):
        self.seen[name] = value
        return self

    def schema(self, schema):
        self.seen["schema"] = schema
        return self

    def load(self, *path):
        return {**self.seen, "path": path}

    start = load


SERVERS = {"kafka.bootstrap.servers": "broker:9092"}


def test_source_names_the_topic():
    want = {"format": "kafka", **SERVERS, "subscribe": "cards", "path": ()}
    assert read_records(Recorder(), "cards", "kafka", options=SERVERS) == want


def test_a_topic_pattern_takes_its_place():
    got = read_records(Recorder(), "cards", "kafka", options={**SERVERS, "subscribePattern": "cards.*"})
    assert "subscribe" not in got and got["subscribePattern"] == "cards.*"


def test_sink_names_the_topic():
    got = write_records(Recorder(), "answers", "/checkpoint", "kafka", SERVERS)
    assert got == {"format": "kafka", **SERVERS, "topic": "answers", "checkpointLocation": "/checkpoint", "path": ()}


def test_folders_are_paths():
    assert read_records(Recorder(), "/in")["path"] == ("/in",)
    assert write_records(Recorder(), "/out", "/checkpoint")["path"] == ("/out",)
