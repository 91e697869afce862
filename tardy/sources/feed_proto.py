"""Message classes for the realtime transit feed, built in code.

The feed is a protocol-buffer (proto2) message.  Its descriptor is declared
here from the public feed specification -- field names, numbers, labels and
types -- so workers need no generated bindings and no schema file.  Only
wire-relevant facts matter: field numbers, wire types and which fields are
required.  Enum values are given in their natural order.
"""

from __future__ import annotations

from functools import lru_cache

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_F = descriptor_pb2.FieldDescriptorProto
OPTIONAL, REQUIRED, REPEATED = _F.LABEL_OPTIONAL, _F.LABEL_REQUIRED, _F.LABEL_REPEATED
STRING, BOOL, INT32, INT64, UINT32, UINT64 = (
    _F.TYPE_STRING, _F.TYPE_BOOL, _F.TYPE_INT32, _F.TYPE_INT64, _F.TYPE_UINT32, _F.TYPE_UINT64)
FLOAT, DOUBLE, MESSAGE, ENUM = _F.TYPE_FLOAT, _F.TYPE_DOUBLE, _F.TYPE_MESSAGE, _F.TYPE_ENUM

PACKAGE = "tardy.feed"

# Enums of the feed specification: name -> [(value name, number), ...].
ENUMS = {
    "Incrementality": [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)],
    "StopScheduleRelationship": [("SCHEDULED", 0), ("SKIPPED", 1), ("NO_DATA", 2)],
    "TripScheduleRelationship": [("SCHEDULED", 0), ("ADDED", 1), ("UNSCHEDULED", 2),
                                 ("CANCELED", 3)],
    "VehicleStopStatus": [("INCOMING_AT", 0), ("STOPPED_AT", 1), ("IN_TRANSIT_TO", 2)],
    "CongestionLevel": [("UNKNOWN_CONGESTION_LEVEL", 0), ("RUNNING_SMOOTHLY", 1),
                        ("STOP_AND_GO", 2), ("CONGESTION", 3), ("SEVERE_CONGESTION", 4)],
    "OccupancyStatus": [("EMPTY", 0), ("MANY_SEATS_AVAILABLE", 1), ("FEW_SEATS_AVAILABLE", 2),
                        ("STANDING_ROOM_ONLY", 3), ("CRUSHED_STANDING_ROOM_ONLY", 4),
                        ("FULL", 5), ("NOT_ACCEPTING_PASSENGERS", 6)],
    "Cause": [("UNKNOWN_CAUSE", 1), ("OTHER_CAUSE", 2), ("TECHNICAL_PROBLEM", 3), ("STRIKE", 4),
              ("DEMONSTRATION", 5), ("ACCIDENT", 6), ("HOLIDAY", 7), ("WEATHER", 8),
              ("MAINTENANCE", 9), ("CONSTRUCTION", 10), ("POLICE_ACTIVITY", 11),
              ("MEDICAL_EMERGENCY", 12)],
    "Effect": [("NO_SERVICE", 1), ("REDUCED_SERVICE", 2), ("SIGNIFICANT_DELAYS", 3),
               ("DETOUR", 4), ("ADDITIONAL_SERVICE", 5), ("MODIFIED_SERVICE", 6),
               ("OTHER_EFFECT", 7), ("UNKNOWN_EFFECT", 8), ("STOP_MOVED", 9)],
}

# Messages of the feed specification:
# name -> [(field, number, label, type, message or enum type name), ...].
MESSAGES = {
    "FeedMessage": [("header", 1, REQUIRED, MESSAGE, "FeedHeader"),
                    ("entity", 2, REPEATED, MESSAGE, "FeedEntity")],
    "FeedHeader": [("gtfs_realtime_version", 1, REQUIRED, STRING, None),
                   ("incrementality", 2, OPTIONAL, ENUM, "Incrementality"),
                   ("timestamp", 3, OPTIONAL, UINT64, None)],
    "FeedEntity": [("id", 1, REQUIRED, STRING, None),
                   ("is_deleted", 2, OPTIONAL, BOOL, None),
                   ("trip_update", 3, OPTIONAL, MESSAGE, "TripUpdate"),
                   ("vehicle", 4, OPTIONAL, MESSAGE, "VehiclePosition"),
                   ("alert", 5, OPTIONAL, MESSAGE, "Alert")],
    "TripUpdate": [("trip", 1, REQUIRED, MESSAGE, "TripDescriptor"),
                   ("stop_time_update", 2, REPEATED, MESSAGE, "StopTimeUpdate"),
                   ("vehicle", 3, OPTIONAL, MESSAGE, "VehicleDescriptor"),
                   ("timestamp", 4, OPTIONAL, UINT64, None),
                   ("delay", 5, OPTIONAL, INT32, None)],
    "StopTimeEvent": [("delay", 1, OPTIONAL, INT32, None),
                      ("time", 2, OPTIONAL, INT64, None),
                      ("uncertainty", 3, OPTIONAL, INT32, None)],
    "StopTimeUpdate": [("stop_sequence", 1, OPTIONAL, UINT32, None),
                       ("arrival", 2, OPTIONAL, MESSAGE, "StopTimeEvent"),
                       ("departure", 3, OPTIONAL, MESSAGE, "StopTimeEvent"),
                       ("stop_id", 4, OPTIONAL, STRING, None),
                       ("schedule_relationship", 5, OPTIONAL, ENUM, "StopScheduleRelationship")],
    "VehiclePosition": [("trip", 1, OPTIONAL, MESSAGE, "TripDescriptor"),
                        ("position", 2, OPTIONAL, MESSAGE, "Position"),
                        ("current_stop_sequence", 3, OPTIONAL, UINT32, None),
                        ("current_status", 4, OPTIONAL, ENUM, "VehicleStopStatus"),
                        ("timestamp", 5, OPTIONAL, UINT64, None),
                        ("congestion_level", 6, OPTIONAL, ENUM, "CongestionLevel"),
                        ("stop_id", 7, OPTIONAL, STRING, None),
                        ("vehicle", 8, OPTIONAL, MESSAGE, "VehicleDescriptor"),
                        ("occupancy_status", 9, OPTIONAL, ENUM, "OccupancyStatus")],
    "Position": [("latitude", 1, REQUIRED, FLOAT, None),
                 ("longitude", 2, REQUIRED, FLOAT, None),
                 ("bearing", 3, OPTIONAL, FLOAT, None),
                 ("odometer", 4, OPTIONAL, DOUBLE, None),
                 ("speed", 5, OPTIONAL, FLOAT, None)],
    "Alert": [("active_period", 1, REPEATED, MESSAGE, "TimeRange"),
              ("informed_entity", 5, REPEATED, MESSAGE, "EntitySelector"),
              ("cause", 6, OPTIONAL, ENUM, "Cause"),
              ("effect", 7, OPTIONAL, ENUM, "Effect"),
              ("url", 8, OPTIONAL, MESSAGE, "TranslatedString"),
              ("header_text", 10, OPTIONAL, MESSAGE, "TranslatedString"),
              ("description_text", 11, OPTIONAL, MESSAGE, "TranslatedString")],
    "TimeRange": [("start", 1, OPTIONAL, UINT64, None),
                  ("end", 2, OPTIONAL, UINT64, None)],
    "TripDescriptor": [("trip_id", 1, OPTIONAL, STRING, None),
                       ("start_time", 2, OPTIONAL, STRING, None),
                       ("start_date", 3, OPTIONAL, STRING, None),
                       ("schedule_relationship", 4, OPTIONAL, ENUM, "TripScheduleRelationship"),
                       ("route_id", 5, OPTIONAL, STRING, None),
                       ("direction_id", 6, OPTIONAL, UINT32, None)],
    "VehicleDescriptor": [("id", 1, OPTIONAL, STRING, None),
                          ("label", 2, OPTIONAL, STRING, None),
                          ("license_plate", 3, OPTIONAL, STRING, None)],
    "EntitySelector": [("agency_id", 1, OPTIONAL, STRING, None),
                       ("route_id", 2, OPTIONAL, STRING, None),
                       ("route_type", 3, OPTIONAL, INT32, None),
                       ("trip", 4, OPTIONAL, MESSAGE, "TripDescriptor"),
                       ("stop_id", 5, OPTIONAL, STRING, None)],
    "TranslatedString": [("translation", 1, REPEATED, MESSAGE, "Translation")],
    "Translation": [("text", 1, REQUIRED, STRING, None),
                    ("language", 2, OPTIONAL, STRING, None)],
}


def file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    fd = descriptor_pb2.FileDescriptorProto(name="tardy_feed.proto", package=PACKAGE,
                                            syntax="proto2")
    for name, values in ENUMS.items():
        e = fd.enum_type.add(name=name)
        for value_name, number in values:
            # Enum value names share the package scope, so prefix them.
            e.value.add(name=f"{name}_{value_name}", number=number)
    for name, fields in MESSAGES.items():
        m = fd.message_type.add(name=name)
        for field, number, label, ftype, type_name in fields:
            f = m.field.add(name=field, number=number, label=label, type=ftype)
            if type_name:
                f.type_name = f".{PACKAGE}.{type_name}"
    return fd


@lru_cache(maxsize=1)
def message_classes() -> dict[str, type]:
    """Message classes by name, built once per Python worker."""
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_descriptor())
    return {name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{PACKAGE}.{name}"))
            for name in MESSAGES}
