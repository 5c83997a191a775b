"""Writers: framed topic records, point bucket maintenance, text exports and archives."""
