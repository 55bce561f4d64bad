"""Byte-level BPE: encoding, decoding, counting and packing token ids."""
