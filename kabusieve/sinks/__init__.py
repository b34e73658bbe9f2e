"""Writers: headered CSV, Shift_JIS exports, dated snapshots and the outbox."""
