-- Whole minutes since the epoch.
floor(epoch($1) / 60)::BIGINT
