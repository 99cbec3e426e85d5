"""Reference SQL (DuckDB dialect) stating what the queries return.

Each statement runs over the raw tables registered as views under their
names and recomputes a query's result independently of the Spark plans: the
settled and cleaned tables and the KPI table are CTEs written from the
rules, with integer arithmetic for exact rounding. Tests compare the Spark
queries with these statements.
"""

from __future__ import annotations

_KEY_ORDER = ("impressions", "unique_reach", "clicks", "likes", "shares", "comments", "leads",
              "conversions", "revenue_generated", "is_verified", "lead_quality_score")


def R(n: str, d: str, scale: int = 2, ns: int = 0, ds: int = 0, factor: int = 1,
      precision: int = 18) -> str:
    """Exact ``factor * n / d`` rounded half away from zero (NULL if d = 0)."""
    def integer(x: str, s: int) -> str:
        return f"cast(({x}) * {10 ** s} as hugeint)" if s else f"cast(({x}) as hugeint)"
    k = ds - ns + scale
    nn = f"({integer(n, ns)} * {factor * 10 ** max(k, 0)})"
    dd = f"({integer(d, ds)} * {10 ** max(-k, 0)})"
    q = f"((2 * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    signed = f"(case when ({nn} < 0) <> ({dd} < 0) then -{q} else {q} end)"
    unit = f"cast({10 ** -scale if scale else 1} as decimal({scale + 1},{scale}))" if scale \
        else "1"
    value = f"cast(cast({signed} as decimal(38,0)) * {unit} as decimal({precision},{scale}))"
    return f"(case when {dd} = 0 then null else {value} end)"


def AVG(c: str, ns: int = 2) -> str:
    return R(f"sum({c})", f"count({c})", ns=ns)


def TC(c: str) -> str:
    """Title case: upper-case letters at the start or after a non-alphanumeric."""
    return (f"array_to_string(list_transform(string_split(lower({c}), ''), lambda ch, i: "
            f"case when i = 1 or not regexp_matches(string_split(lower({c}), '')[i-1], "
            f"'[\\p{{L}}\\p{{N}}]') then upper(ch) else ch end), '')")


def _unique(src: str, key: str) -> str:
    return f"select * from {src} where ({key}) not in (select ({key}) from {src} group by {key} having count(*) > 1)"


# Rows of each raw table that pass the per-row rules and references; the
# parents named here are the settled CTEs defined before the table.
PASS = {
    "platforms": "platform_id is not null and platform_name is not null and length(platform_name) <= 50",
    "parent_companies": "company_id is not null and company_name is not null and length(company_name) <= 100",
    "brands": """brand_id is not null and brand_name is not null and company_id is not null
        and length(brand_name) <= 100 and coalesce(length(industry), 0) <= 80
        and company_id in (select company_id from companies_s)""",
    "products": """product_id is not null and product_name is not null and brand_id is not null
        and length(product_name) <= 100 and brand_id in (select brand_id from brands_s)""",
    "creators": """creator_id is not null and coalesce(length(creator_name), 0) <= 100
        and coalesce(length(niche), 0) <= 80""",
    "creator_platforms": """creator_id is not null and platform_id is not null
        and creator_id in (select creator_id from creators_s)
        and platform_id in (select platform_id from platforms_s)""",
    "campaigns": """campaign_id is not null and brand_id is not null and campaign_name is not null
        and length(campaign_name) <= 150 and coalesce(length(campaign_type), 0) <= 80
        and coalesce(length(campaign_goal), 0) <= 80 and not coalesce(end_date < start_date, false)
        and brand_id in (select brand_id from brands_s)
        and (product_id is null or product_id in (select product_id from products_s))""",
    "collaborations": """collaboration_id is not null and campaign_id is not null and creator_id is not null
        and coalesce(length(content_type), 0) <= 80
        and campaign_id in (select campaign_id from campaigns_s)
        and creator_id in (select creator_id from creators_s)""",
    "collaboration_platforms": """collaboration_id is not null and platform_id is not null
        and collaboration_id in (select collaboration_id from collaborations_s)
        and platform_id in (select platform_id from platforms_s)""",
    "performance_metrics": """collaboration_id is not null and platform_id is not null
        and metric_date is not null
        and not coalesce(unique_reach > impressions, false) and not coalesce(clicks > impressions, false)
        and not coalesce(likes > impressions, false)
        and not coalesce(lead_quality_score < 0 or lead_quality_score > 100, false)
        and collaboration_id in (select collaboration_id from collaborations_s)
        and platform_id in (select platform_id from platforms_s)""",
}

STORED = f"""
p0 as (select distinct * from platforms where {PASS['platforms']}),
platforms_s as ({_unique('p0', 'platform_id')} and platform_name not in
       (select platform_name from p0 group by 1 having count(*) > 1)),
co0 as (select distinct * from parent_companies where {PASS['parent_companies']}),
companies_s as ({_unique('co0', 'company_id')}),
b0 as (select distinct * from brands where {PASS['brands']}),
brands_s as ({_unique('b0', 'brand_id')} and (brand_name, company_id) not in
       (select (brand_name, company_id) from b0 group by brand_name, company_id having count(*) > 1)),
pr0 as (select distinct * from products where {PASS['products']}),
products_s as ({_unique('pr0', 'product_id')}),
cr0 as (select distinct * from creators where {PASS['creators']}),
creators_s as ({_unique('cr0', 'creator_id')}),
cpl_s as (select distinct * from creator_platforms where {PASS['creator_platforms']}),
ca0 as (select distinct * from campaigns where {PASS['campaigns']}),
campaigns_s as ({_unique('ca0', 'campaign_id')}),
cl0 as (select distinct * from collaborations where {PASS['collaborations']}),
collaborations_s as ({_unique('cl0', 'collaboration_id')}),
cps_s as (select distinct * from collaboration_platforms where {PASS['collaboration_platforms']}),
m0 as (select * from performance_metrics where {PASS['performance_metrics']}),
metrics_s as (select * exclude (rn) from (select *, row_number() over (
         partition by collaboration_id, platform_id, metric_date
         order by loaded_at, {', '.join(c + ' nulls first' for c in _KEY_ORDER)}) as rn from m0)
       where rn = 1)
"""

_STORED_NAMES = {"platforms": "platforms_s", "parent_companies": "companies_s", "brands": "brands_s",
                 "products": "products_s", "creators": "creators_s", "creator_platforms": "cpl_s",
                 "campaigns": "campaigns_s", "collaborations": "collaborations_s",
                 "collaboration_platforms": "cps_s", "performance_metrics": "metrics_s"}


def _load_counts() -> str:
    """Rows read, stored and rejected per table; the rest are collapsed repeats."""
    parts = []
    for t, stored in _STORED_NAMES.items():
        parts.append(f"""select '{t}' as table_name, (select count(*) from {t}) as rows_read,
            (select count(*) from {stored}) as rows_loaded,
            (select count(*) from {t}) - (select count(*) from {stored})
              - ((select count(*) from {t} where {PASS[t]})
                 - (select count(*) from (select distinct * from {t} where {PASS[t]})))
              as rows_rejected""")
    return f"with {STORED} " + " union all ".join(parts)


CLEANED = f"""
cl_t as (select c.*, case when ca.budget < 10000 then 'small' when ca.budget <= 50000 then 'medium'
         else 'large' end as tier from collaborations_s c left join campaigns_s ca using (campaign_id)),
fills as (select tier, {AVG('payment_amount')} as fill from cl_t group by tier),
collaborations_c as (select collaboration_id, campaign_id, creator_id, content_type,
         cast(coalesce(payment_amount, fill) as decimal(10,2)) as payment_amount
         from cl_t left join fills using (tier)),
creators_c as (select creator_id, creator_name, {TC('niche')} as niche, follower_count, post_count
               from creators_s),
brands_c as (select brand_id, brand_name, company_id, {TC('industry')} as industry from brands_s),
platforms_c as (select platform_id, {TC('platform_name')} as platform_name from platforms_s),
campaigns_c as (select campaign_id, brand_id, product_id, campaign_name, {TC('campaign_type')} as campaign_type,
                {TC('campaign_goal')} as campaign_goal, start_date, end_date, budget from campaigns_s)
"""


def _kpi_select(metrics: str = "metrics_s") -> str:
    goal = "campaign_goal"
    aware = f"{goal} in ('Awareness', 'Reach')"
    inter = "(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0))"
    return f"""
kpi_base as (select cl.collaboration_id, cl.creator_id, cl.campaign_id, b.brand_id, co.company_id,
    cr.creator_name, cr.niche, cr.follower_count, p.platform_name, b.brand_name, b.industry,
    co.company_name, ca.campaign_name, ca.campaign_type, ca.campaign_goal, ca.start_date,
    ca.end_date, ca.budget, cast(ca.end_date - ca.start_date as integer) as campaign_duration_days,
    cl.content_type, cl.payment_amount, m.metric_date, m.impressions, m.unique_reach, m.clicks,
    m.likes, m.shares, m.comments, m.leads, m.conversions, m.revenue_generated, m.is_verified,
    m.lead_quality_score
  from {metrics} m
  join cps_s cp using (collaboration_id, platform_id)
  join platforms_c p using (platform_id)
  join collaborations_c cl using (collaboration_id)
  join creators_c cr on cr.creator_id = cl.creator_id
  join campaigns_c ca on ca.campaign_id = cl.campaign_id
  join brands_c b on b.brand_id = ca.brand_id
  join companies_s co on co.company_id = b.company_id
  where cr.creator_name is not null and cr.niche is not null and m.is_verified),
kpi as (select *,
  case when impressions > 0 then {R(inter, 'impressions', factor=100)} end as engagement_rate,
  case when impressions > 0 then {R('clicks', 'impressions', factor=100)} end as ctr,
  case when {aware} and impressions > 0 then {R('unique_reach', 'impressions', factor=100)} end
    as unique_reach_rate,
  case when {aware} and impressions > 0 then {R('payment_amount', 'impressions', ns=2, factor=1000)} end
    as cpm,
  case when {goal} = 'Lead Generation' and leads > 0 then {R('payment_amount', 'leads', ns=2)} end as cpl,
  case when {goal} = 'Conversion' and conversions > 0 then {R('payment_amount', 'conversions', ns=2)} end
    as cpa,
  case when {goal} = 'Conversion' and payment_amount > 0 and revenue_generated is not null
    then {R('revenue_generated', 'payment_amount', ns=2, ds=2)} end as roas,
  case when {goal} = 'Conversion' and clicks > 0 and conversions is not null
    then {R('conversions', 'clicks', factor=100)} end as conversion_rate,
  case when {goal} = 'Lead Generation' and clicks > 0 and leads is not null
    then {R('leads', 'clicks', factor=100)} end as lead_conversion_rate,
  case when campaign_duration_days > 0 then {R('impressions', 'campaign_duration_days')} end
    as impressions_per_day,
  case when budget > 0 then {R('payment_amount', 'budget', ns=2, ds=2, factor=100)} end
    as budget_utilisation_pct
  from kpi_base)
"""


def with_kpi(body: str) -> str:
    return f"with {STORED}, {CLEANED}, {_kpi_select()} {body}"


ER = AVG("engagement_rate") + " as avg_engagement_rate"
CTR = AVG("ctr") + " as avg_ctr"
IMP = "cast(sum(impressions) as bigint) as total_impressions"


def _tier(col: str, branches: list[tuple[str, str]], other: str) -> str:
    return "case " + " ".join(f"when {col} {cond} then '{label}'" for cond, label in branches) + \
        f" else '{other}' end"


DURATION_TIER = _tier("campaign_duration_days", [
    ("<= 30", "1. Short (≤30 days)"), ("<= 90", "2. Medium (31-90 days)"),
    ("<= 180", "3. Long (91-180 days)"), ("<= 365", "4. Extended (181-365 days)")],
    "5. Multi-Year (365+ days)")
BUDGET_TIER = _tier("budget", [("< 10000", "1. Small (<$10K)"), ("<= 50000", "2. Medium ($10K-$50K)")],
                    "3. Large (>$50K)")
ROAS_TIER = _tier("roas", [("< 1", "1. Loss (<1x)"), ("< 2", "2. Break Even (1x-2x)"),
                           ("< 5", "3. Good (2x-5x)"), ("< 10", "4. Strong (5x-10x)")],
                  "5. Exceptional (10x+)")


# Industries that suit a creator's niche.
FITTING = {
    "Beauty": ("Beauty", "Health", "Fashion"), "Fitness": ("Fitness", "Health", "Food & Beverage"), "Gaming": ("Gaming", "Tech"),
    "Food": ("Food & Beverage", "Health"), "Travel": ("Travel", "Fashion", "Food & Beverage"), "Fashion": ("Fashion", "Beauty"),
    "Tech": ("Tech", "Gaming"), "Lifestyle": ("Beauty", "Fashion", "Health", "Food & Beverage"),
}


def reference_sql() -> dict[str, str]:
    k = with_kpi
    q = {
        "build_kpi_summary": k("select * from kpi"),
        "incremental_kpi_refresh": k("select * from kpi"),
        "platform_engagement": k(f"""select platform_name,
            count(distinct collaboration_id) as total_collaborations, {ER}, {CTR}, {IMP},
            cast(sum(unique_reach) as bigint) as total_unique_reach,
            {AVG('impressions_per_day')} as avg_impressions_per_day
            from kpi group by platform_name"""),
        "niche_effectiveness": k(f"""select industry, campaign_goal, niche,
            count(distinct creator_id) as creator_count, {ER}, {CTR}, {IMP}
            from kpi group by all having count(distinct creator_id) >= 3"""),
        "creator_versatility": k(f"""select creator_name, niche,
            count(distinct platform_name) as platforms_active_on, {ER}, {CTR},
            cast(max(engagement_rate) - min(engagement_rate) as decimal(18,2)) as engagement_variance,
            string_agg(distinct platform_name, ', ' order by platform_name) as platforms
            from kpi group by all having count(distinct platform_name) > 1"""),
        "red_flag_scores": k(f"""select creator_name, niche, brand_name, campaign_name,
            max(budget_utilisation_pct) as budget_utilisation_pct, {ER}, {CTR}, {IMP}, payment_amount,
            {R('max(budget_utilisation_pct) * count(engagement_rate)', 'sum(engagement_rate)', ns=2, ds=2)}
              as red_flag_score
            from kpi group by creator_name, niche, brand_name, campaign_name, payment_amount
            having max(budget_utilisation_pct) > 20 and count(engagement_rate) > 0
               and sum(engagement_rate) < 10 * count(engagement_rate)
            order by red_flag_score desc nulls first, creator_name nulls last, niche nulls last,
              brand_name nulls last, campaign_name nulls last, payment_amount nulls last limit 20"""),
        "campaign_type_alignment": k(f"""select campaign_goal, campaign_type,
            count(distinct campaign_id) as campaign_count, {ER}, {CTR}, {IMP},
            {AVG('budget_utilisation_pct')} as avg_budget_utilisation from kpi group by all"""),
        "duration_performance": k(f"""select {DURATION_TIER} as duration_tier,
            count(distinct campaign_id) as campaign_count, {ER}, {CTR},
            {AVG('impressions_per_day')} as avg_impressions_per_day, {IMP} from kpi group by 1"""),
        "budget_efficiency": k(f"""select campaign_name, campaign_goal, brand_name, budget, {IMP}, {ER},
            {R('sum(impressions)', 'budget', ds=2)} as impressions_per_dollar,
            {R('sum(engagement_rate)', 'count(engagement_rate) * budget', 4, ns=2, ds=2, factor=1000)}
              as engagement_per_1000_dollars
            from kpi group by campaign_name, campaign_goal, brand_name, budget
            order by impressions_per_dollar desc nulls first, campaign_name nulls last,
              campaign_goal nulls last, brand_name nulls last, budget nulls last limit 20"""),
        "industry_comparison": k(f"""select industry, count(distinct brand_id) as brand_count,
            count(distinct campaign_id) as campaign_count, {ER}, {CTR}, {IMP},
            {AVG('budget')} as avg_campaign_budget from kpi group by industry"""),
        "company_portfolio": k(f"""select company_name, brand_name, industry,
            count(distinct campaign_id) as campaign_count, {ER}, {CTR}, {IMP},
            cast(sum(budget) as decimal(22,2)) as total_budget_spent from kpi group by all"""),
        "budget_allocation": k(f"""select industry, {BUDGET_TIER} as budget_tier,
            count(distinct campaign_id) as campaign_count, {AVG('budget')} as avg_budget,
            {ER}, {CTR}, {IMP} from kpi group by 1, 2"""),
        "platform_niche_fit": k(f"""select platform_name, niche,
            count(distinct creator_id) as creator_count, {ER}, {CTR}, {IMP} from kpi group by all"""),
        "platform_ctr": k(f"""select platform_name, {CTR}, min(ctr) as min_ctr, max(ctr) as max_ctr,
            count(distinct collaboration_id) as total_collaborations,
            cast(sum(clicks) as bigint) as total_clicks, {IMP} from kpi group by all"""),
        "platform_cpm": k(f"""select platform_name, campaign_goal,
            count(distinct collaboration_id) as collaborations, {AVG('cpm')} as avg_cpm,
            min(cpm) as min_cpm, max(cpm) as max_cpm, {IMP}
            from kpi where cpm is not null group by all"""),
        "lead_quality_by_niche": k(f"""select niche, industry,
            count(distinct collaboration_id) as collaborations,
            {AVG('lead_quality_score', 0)} as avg_lead_quality, {AVG('cpl')} as avg_cpl,
            {AVG('lead_conversion_rate')} as avg_lead_conversion_rate,
            cast(sum(leads) as bigint) as total_leads
            from kpi where campaign_goal = 'Lead Generation' and lead_quality_score is not null
            group by all"""),
        "roas_distribution": k(f"""select {ROAS_TIER} as roas_tier, count(*) as row_count,
            {AVG('roas')} as avg_roas, min(roas) as min_roas, max(roas) as max_roas,
            count(distinct creator_name) as creators_in_tier from kpi where roas is not null group by 1"""),
        "cpl_benchmark": k(f"""select platform_name, niche,
            count(distinct collaboration_id) as collaborations, {AVG('cpl')} as avg_cpl,
            min(cpl) as min_cpl, max(cpl) as max_cpl,
            {AVG('lead_quality_score', 0)} as avg_lead_quality
            from kpi where campaign_goal = 'Lead Generation' and cpl is not null group by all"""),
        "cpa_analysis": k(f"""select platform_name, niche, campaign_type,
            count(distinct collaboration_id) as collaborations, {AVG('cpa')} as avg_cpa,
            min(cpa) as min_cpa, max(cpa) as max_cpa, {AVG('roas')} as avg_roas,
            {AVG('conversion_rate')} as avg_conversion_rate
            from kpi where campaign_goal = 'Conversion' and cpa is not null group by all"""),
        "campaign_phase_trend": k(f"""select campaign_goal,
            case when p <= 0.33 then '1. Early (first third)' when p <= 0.66 then '2. Mid (second third)'
                 else '3. Late (final third)' end as campaign_phase,
            count(*) as metric_rows, {ER}, {CTR}, {AVG('impressions', 0)} as avg_impressions
            from (select *, case when campaign_duration_days <> 0 then
                    cast(metric_date - start_date as double) / campaign_duration_days end as p from kpi)
            group by 1, 2"""),
        "weekday_performance": k(f"""select rpad(dayname(metric_date), 9, ' ') as day_of_week,
            cast(dayofweek(metric_date) as integer) as day_number, count(*) as metric_rows,
            {ER}, {CTR}, {AVG('impressions', 0)} as avg_impressions from kpi group by 1, 2"""),
        "yearly_performance": k(f"""select cast(year(metric_date) as integer) as year,
            count(distinct campaign_id) as campaigns_active, count(distinct creator_id) as creators_active,
            {ER}, {CTR}, {IMP}, {AVG('budget')} as avg_campaign_budget from kpi group by 1"""),
        "top_creators": k(f"""select creator_name, niche, platform_name, {ER}, {CTR} from kpi
            group by all order by avg_engagement_rate desc nulls first, creator_name, niche,
            platform_name limit 10"""),
        "red_flag_creators": k(f"""select creator_name, campaign_name,
            {AVG('budget_utilisation_pct')} as avg_budget_utilisation, {ER}
            from kpi where budget_utilisation_pct > 40 and engagement_rate < 9.75 group by all"""),
        "kpi_row_counts": k("""select false as is_total, campaign_goal, count(*) as rows from kpi
            group by campaign_goal union all select true, null, count(*) from kpi"""),
        "red_flag_tiers": k(f"""select collaboration_id, creator_id, campaign_id,
            max(budget_utilisation_pct) as max_budget_utilisation, {ER},
            case when max(budget_utilisation_pct) > 40 and count(engagement_rate) > 0
                   and sum(engagement_rate) < 9.75 * count(engagement_rate) then 'High Risk'
                 when max(budget_utilisation_pct) > 28 and count(engagement_rate) > 0
                   and sum(engagement_rate) < 9.75 * count(engagement_rate) then 'Medium Risk'
                 when max(budget_utilisation_pct) > 28 and count(engagement_rate) > 0
                   and sum(engagement_rate) < 14.59 * count(engagement_rate) then 'Low Risk'
                 else 'No Flag' end as risk_tier
            from kpi group by all"""),
        "executive_overview": k(f"""select false as is_total, campaign_goal,
            count(distinct campaign_id) as campaigns, count(distinct creator_id) as creators,
            {IMP}, {ER}, {CTR} from kpi group by campaign_goal
            union all select true, null, count(distinct campaign_id), count(distinct creator_id),
            {IMP}, {ER}, {CTR} from kpi"""),
        "creator_tier_performance": k(f"""select case when follower_count is null then '5. Unknown'
              when follower_count < 10000 then '1. Nano (<10K)'
              when follower_count < 100000 then '2. Micro (10K-100K)'
              when follower_count < 1000000 then '3. Mid (100K-1M)' else '4. Mega (1M+)' end
              as creator_tier, count(distinct creator_id) as creator_count, {ER}, {CTR}, {IMP}
            from kpi group by 1"""),
        "stream_red_flag_alerts": k("""select collaboration_id, creator_name, campaign_name,
            platform_name, metric_date, budget_utilisation_pct, engagement_rate from kpi
            where budget_utilisation_pct > 40 and engagement_rate < 9.75"""),
    }
    q["publish_kpi_table"] = f"""with {STORED}, {CLEANED},
        early as (select * exclude (rn) from (select *, row_number() over (
          partition by collaboration_id, platform_id, metric_date
          order by loaded_at, {', '.join(c + ' nulls first' for c in _KEY_ORDER)}) as rn
          from m0 where loaded_at < timestamptz '2024-07-01 00:00:00+00') where rn = 1),
        {_kpi_select('metrics_s')}, {_kpi_select('early').replace('kpi_base', 'early_base').replace('kpi as', 'early_kpi as')}
        select campaign_goal, sum(b) as rows_before, sum(a) as rows_after, coalesce(sum(b * impressions), 0) as impressions_before,
          coalesce(sum(a * impressions), 0) as impressions_after
        from (select campaign_goal, impressions, 1 as b, 0 as a from early_kpi
              union all select campaign_goal, impressions, 0, 1 from kpi) group by campaign_goal"""
    q["campaign_pacing"] = f"""with {STORED},
        days as (select campaign_id, unnest(generate_series(start_date, end_date, interval 1 day))::date as day, start_date, end_date,
          budget, target_impressions as target from campaigns_s left join campaign_targets using (campaign_id)
          where start_date is not null and end_date is not null),
        paid as (select campaign_id, paid_on, sum(amount) as amount from (select distinct * from payments)
          join collaborations_s using (collaboration_id) group by all),
        seen as (select campaign_id, metric_date, sum(impressions) as impressions from metrics_s
          join collaborations_s using (collaboration_id) where is_verified group by all),
        totals as (select *, coalesce((select sum(amount) from paid p where p.campaign_id = d.campaign_id and paid_on <= day), 0) as p,
          coalesce((select sum(impressions) from seen s where s.campaign_id = d.campaign_id and metric_date <= day), 0) as i from days d),
        shares as (select *, {R('day - start_date', 'end_date - start_date', factor=100)} as elapsed_pct,
          case when budget > 0 then {R('p', 'budget', ns=2, ds=2, factor=100)} end as spend_pct,
          case when target > 0 then {R('i', 'target', factor=100)} end as delivery_pct from totals)
        select campaign_id, day, elapsed_pct, p, spend_pct, spend_pct - elapsed_pct, i, delivery_pct, delivery_pct - elapsed_pct from shares"""
    fits = ", ".join(f"('{n}', '{i}')" for n, industries in FITTING.items() for i in industries)
    q["recommend_creators"] = k(f"""select brand_id, position, creator_id, avg_engagement_rate from (
          select brand_id, creator_id, avg_engagement_rate,
            row_number() over (partition by brand_id order by avg_engagement_rate desc, creator_id) as position
          from (select creator_id, niche, {ER} from kpi group by all having count(engagement_rate) > 0)
          join (values {fits}) f(niche, industry) using (niche) join brands_c using (industry)
          where (brand_id, creator_id) not in (select (brand_id, creator_id) from collaborations_s join campaigns_s using (campaign_id)))
        where position <= 10""")
    q["stream_platform_engagement"] = q["platform_engagement"]
    q.update(_check_sql())
    q.update(_more_sql())
    tiers = q["red_flag_tiers"]
    q["red_flag_thresholds"] = f"""select
          quantile_cont(cast(max_budget_utilisation as double), 0.9) as utilisation_p90,
          quantile_cont(cast(max_budget_utilisation as double), 0.75) as utilisation_p75,
          quantile_cont(cast(avg_engagement_rate as double), 0.25) as engagement_p25,
          avg(cast(avg_engagement_rate as double)) as engagement_mean
        from ({tiers})"""
    q["export_tables_csv"] = q["table_row_counts"]
    q["export_kpi_csv"] = with_kpi("select count(*) as row_count from kpi")
    counts = {n: f"select '{n}' as table_name, count(*) as row_count from ({q[n]})"
              for n in ("red_flag_tiers", "goal_scorecard", "executive_overview",
                        "creator_tier_performance", "platform_engagement", "yearly_performance")}
    counts["red_flag_thresholds"] = "select 'red_flag_thresholds' as table_name, 1 as row_count"
    q["refresh_dashboard_tables"] = " union all ".join(counts.values())
    q["load_raw_tables"] = _load_counts()
    q["clean_tables"] = q["cleaning_summary"]
    q["register_new_entities"] = """select (select max(creator_id) from creators where creator_id <= 500)
          + row_number() over (order by creator_name nulls first, niche nulls first,
            follower_count nulls first, post_count nulls first, creator_handle nulls first) as creator_id,
          creator_name, niche, follower_count, post_count, creator_handle
        from creators where creator_id > 500"""
    return q


def _check_sql() -> dict[str, str]:
    tables = ("platforms", "parent_companies", "brands", "products", "creators",
              "creator_platforms", "campaigns", "collaborations", "collaboration_platforms",
              "performance_metrics")
    first_arrival = f"""select * exclude (rn) from (select *, row_number() over (
        partition by collaboration_id, platform_id, metric_date
        order by loaded_at, {', '.join(c + ' nulls first' for c in _KEY_ORDER)}) as rn
        from performance_metrics) where rn = 1"""
    inter = "(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0))"
    return {
        "table_row_counts": " union all ".join(
            f"select '{t}' as table_name, count(*) as row_count from {t}" for t in tables),
        "cross_column_checks": """select 'clicks_gt_impressions' as rule,
              count(*) filter (where clicks > impressions) as violations from performance_metrics
            union all select 'reach_gt_impressions', count(*) filter (where unique_reach > impressions)
              from performance_metrics
            union all select 'likes_gt_impressions', count(*) filter (where likes > impressions)
              from performance_metrics""",
        "verification_status": f"""select count(*) filter (where is_verified) as verified_rows,
            count(*) filter (where not is_verified) as unverified_rows,
            coalesce({R('count(*) filter (where not is_verified)', 'count(is_verified)', factor=100)},
                     0.00) as unverified_pct from performance_metrics""",
        "creator_completeness": """select
            count(*) filter (where creator_name is null and niche is not null) as missing_name_only,
            count(*) filter (where creator_name is not null and niche is null) as missing_niche_only,
            count(*) filter (where creator_name is null and niche is null) as missing_both from creators""",
        "creators_without_platform": """select count(*) as creators_without_platform from creators c
            where not exists (select 1 from creator_platforms cp where cp.creator_id = c.creator_id)""",
        "impute_payments": f"""with t as (select c.*, case when ca.budget < 10000 then 'small'
              when ca.budget <= 50000 then 'medium' else 'large' end as tier
              from collaborations c left join campaigns ca using (campaign_id)),
            f as (select tier, {AVG('payment_amount')} as fill from t group by tier)
            select collaboration_id, campaign_id, creator_id, content_type,
              cast(coalesce(payment_amount, fill) as decimal(10,2)) as payment_amount
            from t left join f using (tier)""",
        "merge_metric_batch": first_arrival,
        "stream_metric_ingest": first_arrival,
        "stream_daily_platform_totals": f"""select platform_id, metric_date, count(*) as metric_rows,
            cast(sum(impressions) as bigint) as total_impressions,
            cast(sum(clicks) as bigint) as total_clicks,
            cast(sum({inter}) as bigint) as total_interactions,
            count(*) filter (where not is_verified) as unverified_rows
            from ({first_arrival}) group by all""",
        "late_metric_report": f"""select platform_id, count(*) as total_rows,
            count(*) filter (where d > 7) as late_rows, cast(max(d) as integer) as max_delay_days,
            {R('count(*) filter (where d > 7)', 'count(*)', factor=100)} as late_pct
            from (select *, cast(cast(timezone('UTC', loaded_at) as date) - metric_date as integer) as d
                  from performance_metrics) group by platform_id""",
        "creator_collaboration_counts": """select c.creator_id, c.creator_name, c.niche, c.follower_count,
            coalesce(n, 0) as collab_count from creators c left join
            (select creator_id, count(*) as n from collaborations group by creator_id) x using (creator_id)""",
        "duplicate_creator_rows": """select creator_id, creator_name, niche, follower_count, post_count
            from creators where creator_name in (select creator_name from creators
              where creator_name is not null group by 1 having count(*) > 1)""",
        "lookup_rows": "select * from brands where company_id in (1, 2, 3)",
    }


def _keystr(cols) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(cast({c} as varchar), '')" for c in cols) + ")"


def _more_sql() -> dict[str, str]:
    from brandpulse.schema import (FOREIGN_KEYS, GOAL_RULES, MAX_LENGTHS, NICHE_INDUSTRIES,
                                   NOT_NULL, PRIMARY_KEYS, TABLES, UNIQUE_KEYS)
    from brandpulse.operators.quality import (CASED_COLUMNS, DUPLICATE_KEY_CHECKS,
                                              EXPECTED_NULL_COLUMNS, UNEXPECTED_NULL_COLUMNS)

    def key(t):
        return _keystr(PRIMARY_KEYS[t])

    req = []
    for t in TABLES:
        for c in dict.fromkeys(PRIMARY_KEYS[t] + NOT_NULL.get(t, ())):
            req.append(f"select '{t}' as table_name, 'not_null:{c}' as rule, {key(t)} as key "
                       f"from {t} where {c} is null")
        for c, n in MAX_LENGTHS.get(t, ()):
            req.append(f"select '{t}', 'length:{c}', {key(t)} from {t} where length({c}) > {n}")
    rowc = [f"select 'campaigns' as table_name, 'check:end_after_start' as rule, {key('campaigns')} as key "
            "from campaigns where end_date < start_date"]
    for rule, cond in (("reach_le_impressions", "unique_reach > impressions"),
                       ("clicks_le_impressions", "clicks > impressions"),
                       ("likes_le_impressions", "likes > impressions"),
                       ("lead_score_range", "lead_quality_score < 0 or lead_quality_score > 100")):
        rowc.append(f"select 'performance_metrics', 'check:{rule}', {key('performance_metrics')} "
                    f"from performance_metrics where {cond}")
    keys = []
    for t in TABLES:
        for rule, cols in [("primary_key", PRIMARY_KEYS[t])] + [
                ("unique:" + ",".join(u), u) for u in UNIQUE_KEYS.get(t, ())]:
            nn = " and ".join(f"{c} is not null" for c in cols)
            keys.append(f"select '{t}' as table_name, '{rule}' as rule, {_keystr(cols)} as key "
                        f"from {t} where {nn} group by {', '.join(cols)} having count(*) > 1")
    fks = [f"select '{fk.child}' as table_name, 'foreign_key:{fk.column}' as rule, {key(fk.child)} as key "
           f"from {fk.child} c where c.{fk.column} is not null and not exists "
           f"(select 1 from {fk.parent} p where p.{fk.parent_column} = c.{fk.column})"
           for fk in FOREIGN_KEYS]

    def nulls(spec):
        return " union all ".join(
            f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) "
            f"as null_count from {t}" for t, cols in spec for c in cols)

    imputed = _check_sql()["impute_payments"]
    ranges = [("campaigns", "budget", "budget <= 0"),
              ("collaborations", "payment_amount", "payment_amount <= 0"),
              ("performance_metrics", "impressions", "impressions <= 0")]
    ranges += [("performance_metrics", c, f"{c} < 0") for c in (
        "unique_reach", "clicks", "likes", "shares", "comments", "leads", "conversions",
        "revenue_generated")]
    ranges += [("performance_metrics", "lead_quality_score",
                "lead_quality_score < 0 or lead_quality_score > 100"),
               ("creators", "follower_count", "follower_count < 0"),
               ("creators", "post_count", "post_count < 0")]
    numeric = " union all ".join(
        f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {cond}) as violations "
        f"from {'imputed' if t == 'collaborations' else t}" for t, c, cond in ranges)
    dates = """select 'end_before_start' as rule, count(*) filter (where end_date < start_date) as violations from campaigns
        union all select 'start_before_lo', count(*) filter (where start_date < date '2022-01-01') from campaigns
        union all select 'end_after_hi', count(*) filter (where end_date > date '2025-12-31') from campaigns
        union all select 'metric_before_lo', count(*) filter (where metric_date < date '2022-01-01') from performance_metrics
        union all select 'metric_after_hi', count(*) filter (where metric_date > date '2025-12-31') from performance_metrics"""
    window = """select count(*) filter (where m.metric_date < c.start_date) as before_start,
        count(*) filter (where m.metric_date > c.end_date) as after_end
        from performance_metrics m
        join (select distinct collaboration_id, campaign_id from collaborations) p using (collaboration_id)
        join campaigns c using (campaign_id)"""
    dupkeys = " union all ".join(
        f"select '{t}' as table_name, {_keystr(cols)} as key, count(*) as occurrences from {t} "
        f"where {' and '.join(c + ' is not null' for c in cols)} group by {', '.join(cols)} "
        f"having count(*) > 1" for t, cols in DUPLICATE_KEY_CHECKS)
    casing = " union all ".join(
        f"select '{t}' as table_name, '{c}' as column_name, "
        f"count(*) filter (where {c} is not null and {c} <> {TC(c)}) as values_fixed from {t}"
        for t, c in CASED_COLUMNS)
    comp = _check_sql()
    cross = comp["cross_column_checks"]
    summary = f"""select u.n as unexpected_nulls, p.n as payments_imputed, i.n + w.n as incomplete_creators,
        d.n as duplicate_groups, r.n + x.n as range_issues, dt.n + o.n as date_issues, tf.n as text_fixes,
        v.n as unverified_rows, cast(0 as bigint) as rows_discarded,
        (u.n + d.n + r.n + x.n + dt.n + o.n) = 0 as is_clean
        from (select sum(null_count) as n from ({nulls(UNEXPECTED_NULL_COLUMNS)})) u,
             (select count(*) filter (where payment_amount is null) as n from collaborations) p,
             (select count(*) filter (where creator_name is null or niche is null) as n from creators) i,
             (select creators_without_platform as n from ({comp['creators_without_platform']})) w,
             (select count(*) as n from ({dupkeys})) d,
             (with imputed as ({imputed}) select sum(violations) as n from ({numeric})) r,
             (select sum(violations) as n from ({cross})) x,
             (select sum(violations) as n from ({dates})) dt,
             (select before_start + after_end as n from ({window})) o,
             (select sum(values_fixed) as n from ({casing})) tf,
             (select count(*) filter (where not is_verified) as n from performance_metrics) v"""
    rule_rows = ", ".join(f"('{g.lower()}', '{kind}', '{v.lower()}')"
                          for g, (types, contents) in GOAL_RULES.items()
                          for kind, vals in (("campaign_type", types), ("content_type", contents))
                          for v in vals)
    goal_compat = f"""with r(g, kind, v) as (values {rule_rows})
        select 'campaign_type' as rule, campaign_id as id, campaign_goal, campaign_type as value
        from campaigns c where campaign_type is not null and campaign_goal is not null
          and not exists (select 1 from r where r.kind = 'campaign_type' and r.g = lower(c.campaign_goal)
                          and r.v = lower(c.campaign_type))
        union all
        select 'content_type', cl.collaboration_id, c.campaign_goal, cl.content_type
        from (select distinct * from collaborations) cl join campaigns c using (campaign_id)
        where cl.content_type is not null and c.campaign_goal is not null
          and not exists (select 1 from r where r.kind = 'content_type' and r.g = lower(c.campaign_goal)
                          and r.v = lower(cl.content_type))"""
    policy = """select 'bad_duration' as rule, campaign_id from campaigns
        where case when lower(campaign_type) = 'brand ambassador'
                   then (end_date - start_date) < 90 or (end_date - start_date) > 1095
                   when campaign_type is not null
                   then (end_date - start_date) < 14 or (end_date - start_date) > 90 end
        union all select 'overspent', c.campaign_id from campaigns c
          join (select campaign_id, sum(payment_amount) as paid from (select distinct * from collaborations)
                group by campaign_id) s using (campaign_id)
          where c.budget is not null and s.paid > 0.85 * c.budget
        union all select 'foreign_product', c.campaign_id from campaigns c join products p using (product_id)
          where c.product_id is not null and p.brand_id is distinct from c.brand_id"""
    fit = ", ".join(f"('{n}', '{i}')" for n, inds in NICHE_INDUSTRIES.items() for i in inds)
    inter = "(coalesce(m.likes, 0) + coalesce(m.comments, 0) + coalesce(m.shares, 0))"
    lead = f"""with {STORED}, {CLEANED}, fit(niche, industry) as (values {fit})
        select m.collaboration_id, m.platform_id, m.metric_date,
          cast(least(100, (case when f.niche is not null then 30 else 0 end)
            + case when m.impressions > 0 then least(50, floor(200 * {inter} / m.impressions)) else 0 end)
            as integer) as rule_score
        from metrics_s m join collaborations_c cl using (collaboration_id)
        join campaigns_c ca on ca.campaign_id = cl.campaign_id
        join brands_c b on b.brand_id = ca.brand_id
        join creators_c cr on cr.creator_id = cl.creator_id
        left join fit f on f.niche = cr.niche and f.industry = b.industry
        where ca.campaign_goal = 'Lead Generation'"""
    lineage = f"""with {STORED}, {CLEANED}
        select co.company_name, b.brand_name, ca.campaign_name, cr.creator_name, p.platform_name,
          m.impressions, m.likes
        from metrics_s m join collaborations_c cl using (collaboration_id)
        join campaigns_c ca on ca.campaign_id = cl.campaign_id
        join brands_c b on b.brand_id = ca.brand_id
        join companies_s co on co.company_id = b.company_id
        join creators_c cr on cr.creator_id = cl.creator_id
        join platforms_c p on p.platform_id = m.platform_id
        order by m.collaboration_id nulls first, m.platform_id nulls first, m.metric_date nulls first,
          m.impressions nulls first, m.likes nulls first, co.company_name nulls first,
          b.brand_name nulls first, ca.campaign_name nulls first, cr.creator_name nulls first
        limit 10"""
    kinter = "(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0))"
    rollup = with_kpi(f"""select campaign_id, campaign_name, campaign_goal, budget,
          cast(sum(i) as bigint) as total_impressions, cast(sum(c) as bigint) as total_clicks,
          cast(sum(x) as bigint) as total_interactions, cast(sum(l) as bigint) as total_leads,
          cast(sum(v) as bigint) as total_conversions, cast(sum(r) as decimal(22,2)) as total_revenue,
          cast(sum(p) as decimal(20,2)) as total_payment,
          case when sum(i) > 0 then {R('sum(x)', 'sum(i)', factor=100)} end as overall_engagement_rate,
          case when sum(i) > 0 then {R('sum(c)', 'sum(i)', factor=100)} end as overall_ctr,
          case when campaign_goal = 'Conversion' and sum(p) > 0 then {R('sum(r)', 'sum(p)', ns=2, ds=2)} end
            as overall_roas,
          case when campaign_goal = 'Lead Generation' and sum(l) > 0 then {R('sum(p)', 'sum(l)', ns=2)} end
            as overall_cpl,
          case when budget > 0 then {R('sum(p)', 'budget', ns=2, ds=2, factor=100)} end as spend_pct
        from (select campaign_id, campaign_name, campaign_goal, budget, collaboration_id,
                sum(impressions) as i, sum(clicks) as c, sum({kinter}) as x, sum(leads) as l,
                sum(conversions) as v, sum(revenue_generated) as r, max(payment_amount) as p
              from kpi group by all) group by campaign_id, campaign_name, campaign_goal, budget""")
    from brandpulse.operators.dashboard import GOAL_KPIS
    score_rows = " union all ".join(
        f"select campaign_goal, '{k}' as kpi_name, {AVG(k)} as avg_value from kpi "
        f"where campaign_goal = '{g}' group by campaign_goal" for g, ks in GOAL_KPIS.items() for k in ks)
    return {
        "check_required": " union all ".join(req),
        "check_row_constraints": " union all ".join(rowc),
        "check_keys": " union all ".join(keys),
        "check_foreign_keys": " union all ".join(fks),
        "validate_constraints": " union all ".join(req + keys + fks + rowc),
        "unexpected_nulls": nulls(UNEXPECTED_NULL_COLUMNS),
        "expected_nulls": nulls(EXPECTED_NULL_COLUMNS),
        "numeric_ranges": f"with imputed as ({imputed}) {numeric}",
        "date_ranges": dates,
        "metrics_outside_window": window,
        "duplicate_keys": dupkeys,
        "normalize_casing": casing,
        "cleaning_summary": summary,
        "duplicate_names": """select 'creator' as entity, cast(null as bigint) as parent_id, creator_name as name,
              count(*) as occurrences from creators group by creator_name having count(*) > 1
            union all select 'company', null, company_name, count(*) from parent_companies
              group by company_name having count(*) > 1
            union all select 'brand', company_id, brand_name, count(*) from brands
              group by company_id, brand_name having count(*) > 1
            union all select 'campaign', brand_id, campaign_name, count(*) from campaigns
              group by brand_id, campaign_name having count(*) > 1""",
        "child_counts": """select 'parent_companies' as parent_table, company_id as parent_id,
              count(*) as child_count from brands where company_id is not null group by company_id
            union all select 'creators', creator_id, count(*) from collaborations
              where creator_id is not null group by creator_id""",
        "check_minimum_cardinality": """select distinct 'company_without_campaign' as rule, company_id as id
              from parent_companies pc where not exists (select 1 from campaigns c join brands b
                using (brand_id) where b.company_id = pc.company_id)
            union all select distinct 'campaign_without_creator', campaign_id from campaigns c
              where not exists (select 1 from collaborations cl where cl.campaign_id = c.campaign_id)
            union all select distinct 'collaboration_without_platform', collaboration_id from collaborations cl
              where not exists (select 1 from collaboration_platforms cp
                                where cp.collaboration_id = cl.collaboration_id)""",
        "check_goal_compatibility": goal_compat,
        "check_campaign_policy": policy,
        "score_lead_quality": lead,
        "lineage_sample": lineage,
        "campaign_performance_rollup": rollup,
        "goal_scorecard": with_kpi(score_rows),
    }
