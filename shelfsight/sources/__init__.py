"""Readers and writers: landed tables, landed CSV lines, zone folders, manifests."""
