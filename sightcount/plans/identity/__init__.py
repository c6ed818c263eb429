"""Entity resolution for virtual ids, and detection of previously unseen ids."""
