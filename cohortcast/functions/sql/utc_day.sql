-- The UTC date of an instant.
make_timestamp(epoch_us($1))::DATE
